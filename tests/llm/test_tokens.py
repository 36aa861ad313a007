"""Tests that token IDs match the tokenizers library regardless of chunking, chunk reuse and storage."""

import json
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haunts.llm import chunked_bpe
from haunts.llm.arrays import flatten_bytes
from haunts.llm.token_files import SequenceDataset, read_token_files, write_token_files
from haunts.llm.tokenizer import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
)
from tests.support import rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZ1é́Σİ \u0085 　᠎\x1c😀日",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_tokenizer", "word_tokenizer"])
def both(request):
    tokenizer_json = Path(request.getfixturevalue(request.param)).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encodes_like_the_library(docs_df, records, tokenizer_path, chunk_bytes):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path))
    result = chunked_bpe.encode(
        docs_df, tokenizer_path, chunk_bytes, round_trip=True
    ).collect()
    expected = Counter(
        (doc_id, tuple(reference_token_ids(reference_tokenizer, text)), text or "")
        for doc_id, text in records
    )
    assert (
        Counter((doc_id, tuple(ids), decoded) for doc_id, ids, decoded in result)
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(both, texts):
    encoder, reference_tokenizer = both
    ids, offsets = encoder.encode(*flatten_bytes(pa.array(texts, pa.string())))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_token_ids(reference_tokenizer, text) for text in texts
    ]


def test_word_cache_eviction_bounds_memory_and_preserves_ids(both, monkeypatch):
    monkeypatch.setattr("haunts.llm.tokenizer.REMEMBERED_WORDS", 100)
    (encoder, reference_tokenizer), rng = both, random.Random(0)
    for _ in range(20):
        text = f"{random_prose(rng, 80)} {'long' * 30}"
        assert encoder.encode(*flatten_bytes(pa.array([text])))[
            0
        ].tolist() == reference_token_ids(reference_tokenizer, text)
        assert len(encoder._remembered) < 200


@pytest.mark.overlapping
@pytest.mark.parametrize("chunk_bytes", [24, 512])
def test_shared_chunks_are_reassembled_exactly(spark, byte_tokenizer, chunk_bytes):
    rng = random.Random(chunk_bytes)
    passages = [
        random_prose(rng, 400),
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=3000)),
        "".join(rng.choices("aeinst", k=3000)),
    ]
    passages.append("".join(rng.choices(" \n\t", k=2000)))
    texts = [
        random_prose(rng, 20) + passage[rng.randint(0, 99) :] + random_prose(rng, 9)
        for passage in passages * 3
    ]
    records = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (0, texts[0]),
        (1, texts[5]),
        (None, texts[1]),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, records))
    assert_encodes_like_the_library(docs_df, records, byte_tokenizer, chunk_bytes)


@pytest.mark.overlapping
def test_chunk_boundary_window_expands_when_merges_span_words(
    spark, byte_tokenizer, home
):
    # This synthetic vocabulary merges adjacent symbols left to right, so a chunk boundary can shift all later tokens.
    letters = "".join(f"{letter}Ġ" for letter in "abcdefghijklmnopqrstuvwxyz")
    merges = list(pairwise(letters))
    tokenizer_config = json.loads(Path(byte_tokenizer).read_text(encoding="utf-8")) | {
        "added_tokens": []
    }
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    tokens = [*sorted(set(letters)), *map("".join, merges)]
    tokenizer_config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    (home / "chain.json").write_text(json.dumps(tokenizer_config))
    rng = random.Random(0)
    text = "".join(
        letters[rng.randint(0, 9) : rng.randint(40, 52)] for _ in range(200)
    ).replace("Ġ", " ")
    records = [(1, text), (2, text[7:])]
    assert_encodes_like_the_library(
        make_documents_df(spark, records), records, home / "chain.json", 40
    )


@pytest.mark.overlapping
def test_encode_handles_long_text_and_empty_input(standard, byte_tokenizer):
    for records in [(1, random_prose(random.Random(0), 50_000) * 3)], []:
        assert_encodes_like_the_library(
            make_documents_df(standard, records), records, byte_tokenizer, 512
        )


@pytest.mark.overlapping
def test_decoding_arbitrary_ids_matches_reference(spark, byte_tokenizer):
    rng = random.Random(0)
    reference_tokenizer = Tokenizer.from_file(byte_tokenizer)
    id_lists = [
        [],
        [50256, 99_999],
        *(
            rng.choices(range(upper_bound), k=50)
            for upper_bound in (256, 50257)
            for _ in range(20)
        ),
    ]
    tokens_df = spark.createDataFrame(
        pa.table({"token_ids": pa.array([*id_lists, None], pa.list_(pa.int32()))})
    )
    expected = [
        *(
            reference_tokenizer.decode(ids, skip_special_tokens=False)
            for ids in id_lists
        ),
        "",
    ]
    assert rows(chunked_bpe.decode(tokens_df, byte_tokenizer), "decoded") == Counter(
        zip(expected)
    )


def test_rejects_lossy_tokenizer(spark, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        chunked_bpe.encode(make_documents_df(spark, []), word_tokenizer)


@pytest.mark.overlapping
@pytest.mark.parametrize("length", [1, 7, 2048])
def test_token_files_contain_all_documents_in_order(
    spark, word_tokenizer, home, length
):
    rng = random.Random(length)
    reference_tokenizer = Tokenizer.from_file(word_tokenizer)
    output_dir = home / "token files"
    records = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, f'"{random_prose(rng, rng.randint(1, 80))}"')
            for doc_id in range(30)
        ),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, records))
    write_token_files(
        docs_df, output_dir, word_tokenizer, end_id=1, sequence_length=length
    )

    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    id_lists = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in records if row[0] is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows)]
    )[:-1].tolist()
    expected = Counter(
        (doc_id, *reference_token_ids(reference_tokenizer, text), 1)
        for doc_id, text in records
    )
    assert (
        Counter((row.doc_id, *ids) for row, ids in zip(stored_rows, id_lists))
        == expected
    )

    sequences = list(SequenceDataset(output_dir))
    assert {(len(row), len(mask)) for row, mask in sequences} == {(length, length)}
    assert np.concatenate(
        [row[np.asarray(mask)] for row, mask in sequences]
    ).tolist() == sum(id_lists, [])


def test_document_can_span_batches_and_reads_are_zero_copy(
    cramped, word_tokenizer, home
):
    records = [
        (doc_id, "to be " * (400_000 if doc_id == 20 else 300)) for doc_id in range(40)
    ]
    write_token_files(
        make_documents_df(cramped, records), home, word_tokenizer, end_id=1
    )
    assert rows(read_token_files(cramped, home), "n_tokens") == {
        (601,): 39,
        (800_001,): 1,
    }
    sequences = SequenceDataset(home)
    allocated_before = pa.total_allocated_bytes()
    views = [sequences[i] for i in range(-1, len(sequences))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert not any(ids.flags.owndata for ids, _ in views)
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(cramped, records), home, word_tokenizer, end_id=1
        )


@pytest.mark.overlapping
def test_empty_input_produces_no_sequences(spark, word_tokenizer, home):
    write_token_files(make_documents_df(spark, []), home, word_tokenizer, end_id=1)
    assert not rows(read_token_files(spark, home))
    assert not list(SequenceDataset(home))
