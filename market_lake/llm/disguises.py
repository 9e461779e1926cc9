"""Detect known words obfuscated by any number of inserted letters or split by a space."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from market_lake.llm.batches import as_numpy


class SpellingMatches(NamedTuple):
    """Matches for the target word at index ``number``.

    ``firsts`` and ``lasts`` are the inclusive word positions of each match, ``texts`` is the
    matched text and ``skipped`` is the number of inserted letters.
    """

    number: int
    firsts: np.ndarray
    lasts: np.ndarray
    texts: pa.Array
    skipped: np.ndarray


def find_obfuscated_spellings(
    targets: list[str], vocabulary: pa.Array, codes: np.ndarray, joinable: np.ndarray
) -> Iterator[SpellingMatches]:
    """Find single words and adjacent word pairs that contain a target word as a subsequence.

    A pair is considered only if its first word is ``joinable``. All words must contain only
    letters. Any number of letters may be ``skipped`` inside a word but none at a word boundary, so
    "block ahead" doesn't match "blockhead".
    """
    targets_by_endpoints = defaultdict(list)
    for target_id, word in enumerate(targets):
        targets_by_endpoints[word[0], word[-1]].append(target_id)
    letters = sorted(
        {letter for endpoints in targets_by_endpoints for letter in endpoints}
    )
    group_lookup = np.full((len(letters) + 1,) * 2, -1, np.int32)
    for group_id, endpoints in enumerate(targets_by_endpoints):
        group_lookup[tuple(map(letters.index, endpoints))] = group_id

    def get_letter_ids(*bounds: int) -> np.ndarray:
        chars = pc.utf8_slice_codeunits(vocabulary, *bounds)
        return as_numpy(
            pc.index_in(chars, pa.array(letters, chars.type)).fill_null(-1)
        )[codes]

    first_letters = get_letter_ids(0, 1)
    last_letters = get_letter_ids(-1)
    space = pa.scalar(" ", vocabulary.type)
    pair_groups = np.where(
        joinable[:-1], group_lookup[first_letters[:-1], last_letters[1:]], -1
    )
    for num_spaces, group_ids in enumerate(
        [group_lookup[first_letters, last_letters], pair_groups]
    ):
        positions = np.flatnonzero(group_ids >= 0)
        group_ids = group_ids[positions]
        for group_id, target_ids in enumerate(targets_by_endpoints.values()):
            starts = positions[group_ids == group_id]
            tokens = [vocabulary.take(codes[starts + n]) for n in range(num_spaces + 1)]
            candidates = pc.binary_join_element_wise(*tokens, space)
            for target_id in target_ids:
                pattern = "(?:[^ ]*| )".join(targets[target_id])
                is_match = as_numpy(
                    pc.match_substring_regex(candidates, f"^{pattern}$")
                )
                if is_match.any():
                    matches = candidates.filter(is_match)
                    match_starts = starts[is_match]
                    num_skipped = (
                        as_numpy(pc.utf8_length(matches))
                        - num_spaces
                        - len(targets[target_id])
                    )
                    yield SpellingMatches(
                        target_id,
                        match_starts,
                        match_starts + num_spaces,
                        matches,
                        num_skipped,
                    )
