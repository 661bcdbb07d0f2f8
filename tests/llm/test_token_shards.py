from __future__ import annotations

import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from assaylake.llm.pair_grammar import Grammar
from assaylake.llm.queries import WORD_TOKENIZER, stored_token_ids
from assaylake.llm.tasks import get_tokenizer_path
from assaylake.llm.token_encoder import encoder_for
from assaylake.llm.token_shards import TokenStore
from tests.llm.support import (
    create_corpus_df,
    with_doc_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import assert_same_rows, tuples

EDGE_CASE_FRAGMENTS = [
    *"aSéΣİ7 .,!?'\n\x0b\x1c\x01\u00a0\u0301",
    "'re",
    "<|endoftext|>",
]


@cache
def definition(name: str) -> str:
    return get_tokenizer_path(name).read_text(encoding="utf-8")


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(definition(name))


def encode_texts(
    texts: list[str | None], name: str = WORD_TOKENIZER
) -> list[list[int]]:
    return [
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 7, 7, 70_000]), max_size=300),
    st.integers(0, 300),
    st.integers(0, 300),
)
def test_grammar_expands_any_range_to_original_ids(ids, start, stop):
    grammar = Grammar.of(np.array(ids, np.uint32), min_count=2, min_gain=0)
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, lengths = encoder_for(definition(WORD_TOKENIZER)).encode(pa.array(texts))
    assert [
        [*doc_tokens, 1] for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
    ] == encode_texts(texts)


@pytest.mark.parametrize("phrase", [[5], [1, 2, 3, 4, 5, 6, 7]])
def test_nested_rules_compress_repeated_sequences(phrase):
    grammar = Grammar.of(np.array(phrase * 4096))
    assert (
        len(grammar.sequence) + grammar.rules.size < 60 and grammar.lengths.max() >= 512
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_in_order_with_contiguous_offsets(
    like_a_cluster, spark, tmp_path, name
):
    rows = (
        with_doc_ids(generate_text(seed, seed) for seed in range(60))
        + make_edge_case_rows()
    )
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(
        create_corpus_df(rows), get_tokenizer_path(name), end_id=1, shard_bytes=600
    )

    stored = store.documents().orderBy("start").collect()
    doc_ids, texts = zip(*rows)
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored],
        zip(doc_ids, encode_texts(texts, name)),
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    stream = [token for row in stored for token in row.ids]
    for start, stop in [
        (0, 1),
        (700, 2500),
        (5, 5),
        (len(stream) - 3, len(stream) + 9),
    ]:
        assert [
            token for _, ids in tuples(store.read_range(start, stop)) for token in ids
        ] == stream[start:stop]


def test_empty_table_creates_empty_store_that_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(create_corpus_df([]), get_tokenizer_path(WORD_TOKENIZER), end_id=1)
    assert store.checksums().collect() == store.read_range(0, 9).collect() == []
    with pytest.raises(AnalysisException):
        store.write(
            create_corpus_df([(1, "text")]),
            get_tokenizer_path(WORD_TOKENIZER),
            end_id=1,
        )


def test_query_matches_reference_tokenizer(spark, typical_archive, typical_rows):
    doc_ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in typical_rows("documents"))
    )
    token_ids = encode_texts(texts)
    checksums = [
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in token_ids
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_same_rows(stored_token_ids(spark, typical_archive), expected)
