"""Tests for lossless sequence packing and for best-fit against a linear search, on synthetic text."""

import os
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.dataset
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    get_valid_docs,
)
from tripmill.llm.packing import Matrices, best_fit, pack_documents, write_sequences
from tripmill.llm.queries import packed_token_ids
from tripmill.llm.texts import Texts
from tripmill.llm.tokenizer import Vocabulary

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


@pytest.fixture(scope="module")
def encoder():
    return Vocabulary.read().encoder()


@hypothesis_settings
@given(st.data(), st.integers(1, 40))
def test_best_fit_selects_fullest_bin_that_fits(data, capacity):
    sizes = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    bin_usage = Counter()
    for size, (bin_id, offset) in zip(sizes, best_fit(sizes, capacity), strict=True):
        max_usage = max(
            (used for used in bin_usage.values() if used + size <= capacity), default=0
        )
        assert offset == bin_usage[bin_id] == max_usage
        bin_usage[bin_id] += size


@hypothesis_settings
@given(st.lists(st.text("ab s't1.\n\t  é😀\x1f", max_size=30), min_size=1, max_size=6))
def test_encoding_deduplicated_pretokens_matches_full_text_encoding(encoder, strings):
    ids, offsets = encoder.encode(Texts.of(pa.array(strings)))
    expected = [
        [*encoder.encoding.encode_ordinary(text), encoder.end_id] for text in strings
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("unit", [" ", "é", "\n "])
def test_very_long_pretoken_round_trips(encoder, unit):
    text = unit * 1_100_000 + "x"
    ids, _ = encoder.encode(Texts.of(pa.array([text])))
    assert encoder.encoding.decode(ids[:-1].tolist()) == text


def test_writes_every_token_once_with_its_position(
    spark, many_shards, encoder, tmp_path
):
    seq_len = 128
    output_dir = str(tmp_path / "packed")
    rows = [
        *((n, generate_text(n, n % 70)) for n in range(400)),
        (-1, "<|endoftext|>"),
        *make_edge_case_rows(),
    ]
    write_sequences(
        pack_documents(make_docs_df(spark, rows), seq_len, pool_bytes=30_000),
        output_dir,
    )

    segments, sequence_ids = Counter(), []
    for batch in filter(len, pyarrow.dataset.dataset(output_dir).to_batches()):
        matrices, bounds = Matrices.of(batch), set()
        for i, row in enumerate(batch.to_pylist()):
            ids, positions = matrices.input_ids[i], matrices.position_ids[i]
            segment_metadata = (
                pairwise(row["cu_seqlens"]),
                row["doc_ids"],
                row["doc_offsets"],
            )
            for (start, end), doc_id, offset in zip(*segment_metadata, strict=True):
                assert positions[start:end].tolist() == list(range(end - start))
                segments[doc_id, offset, tuple(ids[start:end].tolist())] += 1
            assert row["n_tokens"] == end and np.all(ids[end:] == encoder.end_id)
            bounds |= {i * seq_len + bound for bound in [*row["cu_seqlens"], seq_len]}
            sequence_ids.append(row["sequence_id"])
        assert matrices.cu_seqlens.tolist() == sorted(bounds)

    expected = Counter()
    for doc_id, text in get_valid_docs(rows):
        ids = (*encoder.encoding.encode_ordinary(text), encoder.end_id)
        expected.update(
            (doc_id, i, ids[i : i + seq_len]) for i in range(0, len(ids), seq_len)
        )
    assert segments == expected
    assert len(set(sequence_ids)) == len(sequence_ids)
    assert sum(len(ids) for *_, ids in expected.elements()) > 0.98 * seq_len * len(
        sequence_ids
    )


def unpack_sequences(sequences_df):
    """Reassemble each document's token IDs from its packed segments."""
    segments = []
    for batch in filter(len, sequences_df.toArrow().to_batches()):
        for ids, row in zip(Matrices.of(batch).input_ids, batch.to_pylist()):
            segment_tokens = (
                ids[start:end].tolist() for start, end in pairwise(row["cu_seqlens"])
            )
            segments += zip(
                row["doc_ids"], row["doc_offsets"], segment_tokens, strict=True
            )
    tokens_by_doc = {}
    for doc_id, _, ids in sorted(segments):
        tokens_by_doc.setdefault(doc_id, []).extend(ids)
    return tokens_by_doc


def test_packed_sample_decodes_to_original_documents(spark, encoder, tiny_dir):
    tokens_by_doc = unpack_sequences(packed_token_ids(spark, tiny_dir))
    decoded = [
        (doc_id, encoder.encoding.decode(ids[:-1]))
        for doc_id, ids in tokens_by_doc.items()
    ]
    assert decoded == get_valid_docs(read_sample_rows(tiny_dir))


@pytest.mark.parametrize(
    "name, load, end_id",
    [
        ("byte_bpe_50k.json", Tokenizer.from_file, 50256),
        ("piece_bpe_32k.model", SentencePieceProcessor, 2),
    ],
)
def test_huggingface_and_sentencepiece_vocabularies_round_trip(
    spark, name, load, end_id
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = dict([*make_edge_case_rows(), (1, "<s>a</s> <|endoftext|>")])
    tokens_by_doc = unpack_sequences(
        pack_documents(make_docs_df(spark, texts.items()), 512, path)
    )
    assert all(ids.index(end_id) == len(ids) - 1 for ids in tokens_by_doc.values())
    decode = load(path).decode
    assert [
        (doc_id, decode(ids[:-1])) for doc_id, ids in tokens_by_doc.items()
    ] == get_valid_docs(texts.items())


def test_large_vocabulary_uses_wider_dtype_and_never_truncates(spark, tmp_path):
    vocab_size = 70_000
    path = str(tmp_path / "numbers.json")
    tokenizer = Tokenizer(
        models.WordLevel(
            {str(token_id): token_id for token_id in range(vocab_size)}, "0"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=9)
    tokenizer.save(path)
    tokens_by_doc = unpack_sequences(
        pack_documents(make_docs_df(spark, [(1, "7 65536 69999"), (2, None)]), 3, path)
    )
    assert tokens_by_doc == {1: [7, 65536, 69999, vocab_size], 2: [vocab_size]}


def test_rejects_unknown_vocabulary_format():
    with pytest.raises(ValueError, match="words.txt"):
        Vocabulary.read("words.txt")


def test_handles_empty_input(spark):
    assert pack_documents(make_docs_df(spark, [])).collect() == []
