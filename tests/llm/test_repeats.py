"""Test substring and suffix-array deduplication against brute-force references."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from appvitals.llm import queries
from appvitals.llm.arrays import flatten_bytes, mix64
from appvitals.llm.bwt import build_transform
from appvitals.llm.repeats import PROVEN
from appvitals.llm.substring_dedup import choose_anchors, dedup_substrings
from appvitals.llm.suffix_dedup import choose_minimizers, dedup_suffixes
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    make_random_text,
    read_rows,
    add_conflicting_columns,
)


def compute_spans(starts: list[int], width: int) -> tuple[tuple[int, int], ...]:
    spans = []
    for start in starts:
        span_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
        spans.append((span_start, start + width))
    return tuple(spans)


def build_expected_row(
    doc_id, tokens, starts: list[int], width: int, join_tokens
) -> tuple:
    spans = compute_spans(starts, width)
    removed_positions = {pos for start, end in spans for pos in range(start, end)}
    kept_content = join_tokens(
        [token for pos, token in enumerate(tokens) if pos not in removed_positions]
    )
    return doc_id, len(tokens), len(removed_positions), spans, kept_content


def dedup_words_brute_force(rows: list[tuple], width: int) -> Counter:
    tokenized_docs = [
        (row[0], tuple(w.decode() for w in (row[1] or "").encode().split()))
        for row in rows
    ]
    ngram_counts = Counter(
        w[i : i + width] for _, w in tokenized_docs for i in range(len(w) - width + 1)
    )
    expected = Counter()
    for doc_id, words in tokenized_docs:
        starts = [
            i
            for i in range(len(words) - width + 1)
            if ngram_counts[words[i : i + width]] > 1
        ]
        expected[build_expected_row(doc_id, words, starts, width, " ".join)] += 1
    return expected


def dedup_bytes_brute_force(rows: list[tuple], width: int) -> Counter:
    seen, expected = set(), Counter()
    row_counts = Counter(row[:2] for row in rows)
    for doc_id, text in sorted(row_counts, key=lambda row: (row[0] is None, row[0])):
        data, starts = (text or "").encode(), []
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                starts.append(i)
            seen.add(data[i : i + width])
        expected[build_expected_row(doc_id, data, starts, width, bytes)] += row_counts[
            doc_id, text
        ]
    return expected


def outcomes(result, size_col: str, kept_col: str) -> Counter:
    rows = result.select(
        "doc_id", size_col, "n_removed", "removed_spans", kept_col
    ).collect()
    return Counter((*row[:3], tuple(map(tuple, row[3])), row[4]) for row in rows)


def make_rows_with_repeats(seed: int) -> list[tuple]:
    """Generate small-vocabulary documents with shared passages, runs and periodic repeats."""
    rng = random.Random(seed)
    passages = [
        make_random_text(seed + n, 150, vocab_size).split()
        for n, vocab_size in enumerate((2, 5, 900))
    ]

    def sample_fragment() -> list[str]:
        start = rng.randrange(150)
        fragment = rng.choice(passages)[
            start : start + rng.choice([1, 2, 3, 7, 34, 35, 36, 90])
        ]
        return fragment * (
            rng.randrange(45) if len(fragment) < 8 and rng.random() < 0.4 else 1
        )

    texts = [
        " ".join(w for _ in range(rng.randrange(7)) for w in sample_fragment())
        for _ in range(120)
    ]
    texts += [f"solo{n} " * n for n in range(15, 40)] + ["é" * 49, "ü" * 51, "z" * 5000]
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("width, crowded", [(35, 1024), (9, 2)])
def test_substring_dedup_matches_brute_force(spark, width, crowded):
    rows = make_edge_case_rows() + make_rows_with_repeats(width)
    result = dedup_substrings(
        add_conflicting_columns(make_documents(spark, rows)), width, crowded
    )
    assert outcomes(result, "n_words", "kept_text") == dedup_words_brute_force(
        rows, width
    )
    assert_extra_columns_preserved(result, "n_words")


@pytest.mark.parametrize("width, crowded", [(100, 1024), (20, 2)])
def test_suffix_dedup_matches_brute_force(spark, width, crowded):
    rows = make_edge_case_rows() + make_rows_with_repeats(width)
    result = dedup_suffixes(
        add_conflicting_columns(make_documents(spark, rows)), width, crowded
    )
    assert outcomes(result, "n_bytes", "kept_bytes") == dedup_bytes_brute_force(
        rows, width
    )
    assert_extra_columns_preserved(result)


def test_suffix_dedup_job_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = {
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in dedup_bytes_brute_force(
            read_rows(sample_dir, "documents", "doc_id", "text"), 100
        )
    }
    assert sorted(
        map(tuple, queries.suffix_dedup(spark, sample_dir).collect())
    ) == sorted(expected)


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=9).map(bytes),
        min_size=1,
        max_size=9,
    ),
    st.sampled_from([2, 7, 1000]),
)
@settings(deadline=None, max_examples=60)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings, block_size):
    temp_dir = tmp_path_factory.mktemp("transform")
    bwt = build_transform(*flatten_bytes(pa.array(strings)), str(temp_dir), block_size)
    suffixes = sorted(
        (s[offset:], -len(s), i, offset)
        for i, s in enumerate(strings)
        for offset in range(len(s) + 1)
    )
    texts = [suffix[0] for suffix in suffixes]
    assert list(bwt.common) == [
        len(os.path.commonprefix(p)) for p in zip([b"", *texts], texts)
    ]
    successors = bwt.successors()
    for row, (text, _, i, offset) in enumerate(suffixes):
        assert (
            bwt.symbols[row] == strings[i][offset - 1]
            if offset
            else bwt.whole[i] == row
        )
        assert not text or suffixes[successors[row]][2:] == (i, offset + 1)
    assert not list(temp_dir.iterdir())


@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(1, 60), st.integers(1, 3)),
        max_size=10,
    ),
    st.sampled_from([2, 3, 200]),
    st.sampled_from([8, 20, 35]),
)
@settings(deadline=None)
def test_identical_windows_get_identical_anchors(slices, alphabet_size, width):
    base = (
        np.random.default_rng(alphabet_size).integers(alphabet_size, size=100).tolist()
    )
    tokens = base[:width] + [
        t
        for offset, size, repeats in slices
        for t in base[offset : offset + size] * repeats
    ]
    for anchors in (
        choose_anchors(mix64(np.array(tokens, np.uint64) + 1), width),
        choose_minimizers(np.array(tokens, np.uint8), width),
    ):
        anchor_keys = np.repeat(
            anchors.names, np.diff(anchors.starts, append=len(tokens) - width + 1)
        )
        keys_by_window = {}
        for start, key in enumerate(anchor_keys):
            seen_keys = keys_by_window.setdefault(
                tuple(tokens[start : start + width]), []
            )
            assert (
                len(seen_keys) >= 2
                if key == PROVEN
                else set(seen_keys) <= {key, PROVEN}
            )
            seen_keys.append(key)
