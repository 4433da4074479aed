import json
import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    records,
    with_conflicting_columns,
)
from tickerloom.llm.records import (
    CorruptRecordError,
    ShardReader,
    frame_record,
    read_manifest,
    read_token_records,
    write_token_records,
)
from tickerloom.llm.token_ids import (
    TextEncoder,
    is_plain_byte_level_bpe,
    get_tokenizer_path,
)

ROWS = [(n * 7 % 61 - 5, prose(n, 60)) for n in range(61)] + list(
    enumerate(EDGE_CASE_TEXTS, 100)
)
ROWS += [(None, "no id"), (3, "same id"), (100, None)]


def build_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return build_reference_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(tokenizer):
    assert is_plain_byte_level_bpe(tokenizer.to_str())
    return TextEncoder(tokenizer.to_str(), by_word=True, end_id=0)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("records") / "with space"
    docs = with_conflicting_columns(documents(*ROWS))
    write_token_records(
        docs,
        output_dir,
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
        shard_bytes=3000,
    )
    return output_dir


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(st.sampled_from("    \n\t\r\x1c\x85\xa0  ’　'sta1.,é漢😀")), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    encoded = [
        np.frombuffer(ids, "<u2").tolist()
        for ids in encoder([text.encode() for text in texts])
    ]
    assert encoded == [
        tokenizer.encode(text, add_special_tokens=False).ids + [0] for text in texts
    ]


def test_per_word_encoding_matches_full_text_for_alphabetic_scripts(tokenizer, encoder):
    text = " ".join(
        f"{char} the{char}s {char * 3}\n{char}ing" for char in map(chr, range(0x900))
    )
    assert np.frombuffer(
        encoder([text.encode()])[0], "<u2"
    ).tolist() == tokenizer.encode(text).ids + [0]


def test_per_word_encoding_is_disabled_when_merges_could_cross_words(tokenizer):
    config = json.loads(tokenizer.to_str())
    for override in (
        {"ignore_merges": True},
        {"vocab": config["model"]["vocab"] | {"a\xff": 60_000}},
    ):
        assert not is_plain_byte_level_bpe(
            json.dumps(config | {"model": config["model"] | override})
        )


def test_evictions_full_cache_and_long_words_do_not_change_token_ids(tokenizer):
    small_cache_encoder = TextEncoder(
        tokenizer.to_str(), by_word=True, end_id=0, slot_bits=3, pool_ids=500
    )
    for seed in range(9):
        text = " ".join(
            [prose(seed, 100), *["x" * length for length in range(13, 19)], "\0" * seed]
        )
        assert np.frombuffer(
            small_cache_encoder([text.encode()])[0], "<u2"
        ).tolist() == tokenizer.encode(text).ids + [0]


def test_other_tokenizers_encode_full_text_and_large_ids_use_uint32():
    tokenizer = build_reference_tokenizer("word_bpe_49k.json")
    assert not is_plain_byte_level_bpe(tokenizer.to_str())
    (ids,) = TextEncoder(tokenizer.to_str(), by_word=False, end_id=70_000)(
        [b"Some  Words"]
    )
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(
        "some words", add_special_tokens=False
    ).ids + [70_000]


def test_records_round_trip_in_doc_id_order(spark, folder, tokenizer):
    actual = records(read_token_records(spark, folder), "start")
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0))
        for doc_id, text in ROWS
    ]
    assert Counter(
        (row["doc_id"], tuple(np.frombuffer(row["ids"], "<u4"))) for row in actual
    ) == Counter(expected)
    assert [row["doc_id"] for row in actual] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
    ]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(row["n_tokens"] for row in actual[:-1]),
    ]


def test_frame_contains_length_payload_and_masked_checksums():
    def unmask_crc(masked_crc: int) -> int:
        rotated = (masked_crc - 0xA282EAD8) % 2**32
        return (rotated << 15 | rotated >> 17) % 2**32

    length, length_crc, payload, payload_crc = struct.unpack(
        "<QI3sI", frame_record(b"abc")
    )
    assert (length, payload) == (3, b"abc")
    assert (unmask_crc(length_crc), unmask_crc(payload_crc)) == (
        zlib.crc32(struct.pack("<Q", 3)),
        zlib.crc32(b"abc"),
    )


def test_index_supports_random_access(spark, folder):
    manifest = records(read_manifest(spark, folder))
    assert len(manifest) > 3
    with ShardReader(str(folder), manifest[0]["shard"]) as shard:
        sequential_ids = [record.doc_id for record in shard]
        shuffled_ids = [record.doc_id for record in shard.shuffled(seed=1)]
    assert len(sequential_ids) == manifest[0]["n_records"]
    assert shuffled_ids != sequential_ids == sorted(shuffled_ids)


@pytest.mark.parametrize("offset", [0, 9, 30])
def test_corrupt_record_is_detected_and_does_not_affect_others(
    spark, folder, tmp_path, offset
):
    shard_name = records(read_manifest(spark, folder))[0]["shard"]
    data = bytearray((folder / f"{shard_name}.records").read_bytes())
    data[offset] ^= 1
    (tmp_path / f"{shard_name}.records").write_bytes(data)
    (tmp_path / f"{shard_name}.index").write_bytes(
        (folder / f"{shard_name}.index").read_bytes()
    )
    with ShardReader(str(tmp_path), shard_name) as shard:
        assert shard[1].doc_id == -4
        with pytest.raises(CorruptRecordError):
            shard.read(0, 1)


def test_orphan_files_are_ignored_and_committed_dataset_is_not_overwritten(
    spark, folder
):
    (folder / "shard-00000000-000000-lost.records").write_bytes(b"cut off")
    assert read_token_records(spark, folder).count() == len(ROWS)
    with pytest.raises(FileExistsError):
        write_token_records(
            documents(), folder, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
        )


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_records(
        documents(), tmp_path, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    assert read_token_records(spark, tmp_path).count() == 0
