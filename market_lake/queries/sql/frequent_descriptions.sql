-- uses: described_lines
SELECT report, description, count(*) AS estimated_rows
FROM described_lines
WHERE description <> ''
GROUP BY report, description
QUALIFY 200 * count(*) >= sum(count(*)) OVER (PARTITION BY report)
