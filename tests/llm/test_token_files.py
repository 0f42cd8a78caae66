import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from riskloom.llm.queries import WORD_TOKENIZER, get_vocabulary_path
from riskloom.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from riskloom.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.helpers import assert_rows_equal, create_df, settings
from tests.llm.corpus import create_corpus_df, make_edge_case_rows, generate_text

ROWS = [
    *((i * 7 % 41 - 5, generate_text(i)) for i in range(41)),
    (3, "the same id again"),
    *make_edge_case_rows(),
]


def expected_documents(rows, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(tokenizer_name))
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(sorted_rows, offsets, encoded_docs)
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with space"
    write_options = {"by_word": True, "frame_tokens": 64, "file_tokens": 1_000}
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, shuffle_conf):
        write_token_files(
            create_corpus_df(spark, ROWS),
            str(path),
            get_vocabulary_path(WORD_TOKENIZER),
            1,
            **write_options,
        )
    return path


def test_token_files_match_full_text_tokenization(spark, folder):
    assert len(list(folder.glob("*.zst"))) > 3
    assert_rows_equal(
        read_token_files(spark, str(folder)),
        expected_documents(ROWS, WORD_TOKENIZER, 1),
    )


def test_looks_up_documents_by_id_across_files(spark, folder):
    requested_ids = [-5, 3, 3, 35, 1_000, 1_003, 999_999, None]
    requested_df = create_df(
        spark, "doc_id long", [(doc_id,) for doc_id in requested_ids]
    )
    expected = [
        row
        for row in expected_documents(ROWS, WORD_TOKENIZER, 1)
        if row[0] in requested_ids[:-1]
    ]
    assert_rows_equal(read_token_files(spark, str(folder), requested_df), expected)


def test_single_document_lookup_reads_only_required_frames(spark, folder):
    manifest_row = (
        spark.read.parquet(f"{folder}/manifest")
        .filter("first_doc_id <= 10 AND 10 <= last_doc_id")
        .first()
    )
    token_file = TokenFile(pa.BufferReader((folder / manifest_row.file).read_bytes()))
    ((_, _, ids),) = token_file.documents([10])
    assert token_file.frames.frames_read <= len(ids) // 64 + 2


def test_ignores_orphaned_files_and_refuses_to_overwrite_committed_output(
    spark, folder
):
    (folder / "000000-lost.tokens.zst").write_bytes(b"cut off")
    assert read_token_files(spark, str(folder)).count() == len(ROWS)
    with pytest.raises(FileExistsError):
        write_token_files(
            create_corpus_df(spark, ROWS),
            str(folder),
            get_vocabulary_path(WORD_TOKENIZER),
            1,
        )


@pytest.mark.parametrize("rows", [ROWS[-9:-3], []], ids=["wide ids", "no rows"])
def test_whitespace_preserving_tokenizers_encode_full_texts(spark, tmp_path, rows):
    write_token_files(
        create_corpus_df(spark, rows),
        str(tmp_path),
        get_vocabulary_path("byte_bpe_50k.json"),
        70_000,
    )
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)),
        expected_documents(rows, "byte_bpe_50k.json", 70_000),
    )


def compress_seekable(content):
    buffer = io.BytesIO()
    writer = FrameWriter(buffer, 100)
    writer.write(content)
    writer.finish(b"index")
    return buffer.getvalue()


def test_standard_zstd_reader_decompresses_seekable_file():
    content = bytes(range(256)) * 3
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(compress_seekable(content), read_across_frames=True)
        .read()
        == content
    )


def test_bit_flips_never_cause_silent_corruption():
    content = bytes(range(250))
    compressed = compress_seekable(content)
    for offset in range(len(compressed)):
        corrupted = (
            compressed[:offset]
            + bytes([compressed[offset] ^ 1])
            + compressed[offset + 1 :]
        )
        try:
            reader = FrameReader(pa.BufferReader(corrupted))
            assert (reader.index(), reader.read(0, len(content))) == (b"index", content)
        except CorruptFileError:
            continue
