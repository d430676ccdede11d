import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tonemill.errors import TonemillError
from tonemill.llm.frames import read_table
from tonemill.llm.queries import sentence_piece_tokens
from tonemill.llm.sentence_pieces import PieceTokenizer, default_model_path


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


def write_unigram_model(path, pieces):
    """Write a synthetic unigram model from (piece, score, type) tuples and return its path."""

    def encode_first_field(payload):
        return bytes([0x0A, len(payload)]) + payload

    entries = [
        encode_first_field(piece.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in [("<unk>", 0, 2), *pieces]
    ]
    path.write_bytes(b"".join(map(encode_first_field, entries)))
    return str(path)


def test_full_table_token_ids_match_sentencepiece(spark, small_tables, library):
    encoded_df = sentence_piece_tokens(spark, small_tables).join(
        read_table(spark, small_tables, "documents"), "doc_id"
    )
    columns = encoded_df.toArrow().to_pydict()
    assert columns["token_ids"] == library.encode(columns["text"])
    assert all(columns["round_trip"]) and columns["n_tokens"] == list(
        map(len, columns["token_ids"])
    )


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, tokenizer, library):
    rng = random.Random(0)
    texts = [
        library.decode(rng.choices(range(259, 32000), k=40)).replace(" ", "", i % 9)
        for i in range(300)
    ]
    texts += ["".join(rng.choices("ab e.-=\n\r\t 1é漢𝔘", k=60)) for _ in range(300)]
    texts += [
        char * count + suffix
        for char in " a-="
        for count in range(1, 40)
        for suffix in ("", "the")
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "<s></s><unk><0x41>",
        "ab" * 1500,
        generate_text(400_000, 1),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids", "fields")
    encoded_df = tokenizer.encode(docs.union(docs.limit(1))).orderBy("doc_id")
    columns = (
        encoded_df.withColumn("decoded", tokenizer.decode("token_ids"))
        .toArrow()
        .to_pydict()
    )
    expected = [text or "" for text in texts[:1] + texts]
    assert columns["token_ids"] == library.encode(expected)
    assert columns["decoded"] == expected


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, tokenizer, library):
    rng = random.Random(1)
    id_sequences = [rng.choices(range(400), k=rng.randrange(8)) for _ in range(300)]
    ids_df = table(
        spark,
        list(enumerate([*id_sequences, None, [-1, None, 32000]])),
        "no int, ids array<int>",
    )
    decoded = [
        row[1] for row in sorted(ids_df.select("no", tokenizer.decode("ids")).collect())
    ]
    assert decoded == [
        library.decode(ids) if ids else "" for ids in [*id_sequences, [], [0, 0, 0]]
    ]


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    rng = random.Random(2)
    pieces = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    scored_pieces = [
        (piece, -rng.randrange(64, 640) / 64, 1)
        for piece in [*"▁abc", *pieces, "▁a", "▁bc"]
    ]
    path = write_unigram_model(tmp_path / "unigram.model", scored_pieces)
    texts = ["".join(rng.choices("abc x", [9, 9, 9, 3, 2], k=50)) for _ in range(200)]
    rows = sorted(PieceTokenizer(path).encode(documents(spark, texts)).collect())
    assert [row.token_ids for row in rows] == SentencePieceProcessor(
        model_file=path
    ).encode(texts)


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(TonemillError, match="user-defined"):
        PieceTokenizer(
            write_unigram_model(tmp_path / "odd.model", [("a", -1, 1), ("<sep>", 0, 4)])
        )


def test_flags_lossy_round_trip_and_handles_empty_input(spark, tokenizer):
    assert (
        not tokenizer.encode(documents(spark, ["a▁b"]), verify=True).first().round_trip
    )
    assert tokenizer.encode(documents(spark, [])).isEmpty()
