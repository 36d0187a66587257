import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from sluiceway.llm.queries import EOS_TOKEN_ID, token_files
from sluiceway.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)
from sluiceway.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_overlapping_corpus,
    expected_corpus_texts,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 .,!'-_×÷éÑ漢🙂́",
    "  ",
    "'s",
    "'ll",
    " the",
    "ab",
    "Z",
    "42",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(FRAGMENTS), min_size=20).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts))] == [
            *expected,
            [],
        ]

    assert_token_ids_match()


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_encode_decode_round_trip(values):
    control, data = encode_values(np.array(values, np.uint32))
    assert (len(control), len(data)) == (
        -(-len(values) // 4),
        sum(max(1, -(-n.bit_length() // 8)) for n in values),
    )
    assert decode_values(control, data, len(values)).tolist() == values


def test_write_read_round_trip(spark, out, vocabulary, ids_of):
    rows = [
        *make_overlapping_corpus(0),
        *EDGE_CASE_ROWS,
        (77_000, "a very long text " * 20_000),
    ]
    name_collision_df = documents(spark, rows).withColumns(
        {"ids": lit(1), "start": lit(2)}
    )
    write_token_files(
        name_collision_df, out, vocabulary, EOS_TOKEN_ID, file_tokens=1000
    )
    expected, start = [], 0
    for doc_id, text in expected_corpus_texts(rows).items():
        expected.append(
            (doc_id, start, len(ids := ids_of(text)), np.array(ids, "<u4").tobytes())
        )
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, out).collect())) == expected

    counts = Counter(
        token for text in expected_corpus_texts(rows).values() for token in ids_of(text)
    )
    assert np.fromfile(f"{out}/ranks.u32", "<u4").tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    files = list(Path(out).glob("*.tok"))
    assert len(files) > 5 and sum(map(os.path.getsize, files)) < 1.5 * start
    with pytest.raises(FileExistsError):
        write_token_files(name_collision_df, out, vocabulary, EOS_TOKEN_ID)


def test_empty_table(spark, out, vocabulary):
    write_token_files(documents(spark, []), out, vocabulary, EOS_TOKEN_ID)
    assert read_token_files(spark, out).collect() == []


def test_job_on_sample_data(spark, samples, sample_texts, ids_of, many_partitions):
    expected, start = [], 0
    for doc_id, text in sample_texts.items():
        expected.append(
            (doc_id, start, len(ids := ids_of(text)), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert sorted(map(tuple, token_files(spark, samples).collect())) == expected
