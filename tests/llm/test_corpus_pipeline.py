"""End-to-end tests for the corpus pipeline on synthetic documents. The credential in them is fake."""

import pyarrow as pa
from pyspark.sql.functions import length, lit

import corpus_pipeline
from market_lake.llm.corpus import DOCUMENT_COLUMNS, load_corpus_tokenizer, read_table
from market_lake.llm.sentence_pieces import Decoder
from tests.compare import assert_rows_equal, get_data_dir
from tests.llm.texts import create_documents_df, generate_text


def test_applies_every_stage_and_keeps_clean_documents(spark, snapshot_of):
    benchmark_text = generate_text(900, 30)
    clean_rows = [(n, generate_text(n, 120)) for n in range(30)]
    clean_rows += [
        (30, None),
        (31, ""),
        (None, generate_text(32, 50)),
        (33, generate_text(33, 40_000)),
    ]
    low_quality_rows = [
        (n, generate_text(n, 120).upper().replace(" ", "!! ")) for n in range(100, 130)
    ]
    duplicate_rows = [
        clean_rows[0],
        (200, clean_rows[1][1]),
        (201, f"{clean_rows[2][1]} And more."),
    ]
    contaminated_row = (
        300,
        f"{generate_text(300, 40)} {benchmark_text} {generate_text(301, 40)}",
    )
    secret_row = (400, f"{generate_text(400, 80)} password=made-up-for-tests")
    docs_df = create_documents_df(
        spark,
        [*clean_rows, *low_quality_rows, *duplicate_rows, contaminated_row, secret_row],
        "score",
        "secrets",
        "ids",
        "source",
    )
    labels = [(n, int(n < 100)) for n in [*range(20), *range(100, 120)]]
    snapshot_dir = snapshot_of(
        documents=docs_df.withColumns(
            {"lang": lit(None).cast("string"), "n_chars": length("text")}
        ),
        labels=spark.createDataFrame(labels, "doc_id bigint, quality int"),
        benchmark=spark.createDataFrame(
            [(1, benchmark_text), (None, None)], "item_id bigint, text string"
        ),
    )
    rows = corpus_pipeline.run(spark, snapshot_dir).collect()
    decoded_texts = (
        Decoder(load_corpus_tokenizer())
        .decode(pa.array([row.ids for row in rows]))
        .to_pylist()
    )
    assert_rows_equal(
        zip([row.doc_id for row in rows], decoded_texts),
        [(n, text or "") for n, text in clean_rows]
        + [(400, f"{generate_text(400, 80)} [SECRET]")],
    )
    assert all(row.is_lossless and row.n_tokens == len(row.ids) for row in rows)


def test_stages_preserve_schema_on_empty_input(spark):
    docs_df = read_table(spark, get_data_dir("sf0.001"), "documents").limit(0)
    results = [
        stage(spark, docs_df, get_data_dir("sf0.001"))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert docs_df.columns == list(DOCUMENT_COLUMNS)
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert all(result.collect() == [] for result in results)
