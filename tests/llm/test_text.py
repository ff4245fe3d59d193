import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm import text
from salesmart.llm.frames import sum_arrays
from salesmart.llm.shingles import ShingleSets

TEXTS = st.lists(
    st.none() | st.text("aAb \t\n\x00\x1cé É漢😀", max_size=60), min_size=1, max_size=6
)


def reference_shingles(content, width):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), content or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    shingle_sets = ShingleSets(pa.array(texts, pa.string()), width)
    expected = [reference_shingles(content, width) for content in texts]
    for i, left in enumerate(expected):
        for j, right in enumerate(expected):
            assert len(np.intersect1d(shingle_sets[i], shingle_sets[j])) == len(
                left & right
            )
            assert (shingle_sets.fingerprints[i] == shingle_sets.fingerprints[j]) == (
                left == right
            )


def test_long_word_hashes_depend_on_every_character():
    variants = ["a" * i + "b" + "a" * (39 - i) for i in range(40)]
    variants += ["a" * length for length in range(1, 41)]
    hashes, _ = text.TextBuffer(pa.array(variants)).hashed_words(
        lambda char: char.strip() or " "
    )
    assert len(set(hashes.tolist())) == len(variants)


def test_handles_invalid_utf8():
    # The bytes are corrupted on purpose.
    invalid_utf8 = pa.array([b"caf\xc3 \xa9 \xff\xfe ok"], pa.binary()).view(
        pa.string()
    )
    assert ShingleSets(invalid_utf8, 1).sizes.tolist() == [4]


def test_slices_cover_all_rows_and_bound_size_excluding_last_row():
    texts = pa.array(["x" * 1000] * 600 + ["y" * 1_000_000, None, ""] + ["z"] * 5)
    slices = list(text.iter_slices(texts))
    assert [
        row for row_slice in slices for row in range(len(texts))[row_slice]
    ] == list(range(len(texts)))
    assert all(
        texts[row_slice][:-1].nbytes < 2 * text.SLICE_BYTES for row_slice in slices
    )


def test_sums_arrays_across_partitions(spark):
    def compute_partial_sums(batch):
        yield np.outer(
            np.bincount(batch["id"].to_numpy() % 1500, minlength=1500), [1, 2]
        )

    assert (
        sum_arrays(spark.range(4500, numPartitions=3), compute_partial_sums, (1500, 2))
        == [3, 6]
    ).all()
    assert not sum_arrays(spark.range(0), compute_partial_sums, (1500, 2)).any()
