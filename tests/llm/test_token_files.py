"""Round-trip tests for token files, using the tokenizers library as the reference."""

import json
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from catchment.llm import queries
from catchment.llm.encoding import Encoding
from catchment.llm.token_files import TokenReader, read_tokens, write_tokens
from catchment.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_documents,
    with_conflicting_columns,
)

WORD_LEVEL = resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
BYTE_LEVEL = resolve_tokenizer_path("byte_bpe_50k.json")
TOKENIZERS = {path: Tokenizer.from_file(path) for path in (WORD_LEVEL, BYTE_LEVEL)}
WORD_LEVEL_SERIALIZER = Encoding.load(WORD_LEVEL, 2, by_word=True).serializer()
SHORT_TEXTS = [generate_text(seed, 25) for seed in range(600)]


def ids_of(text: str | None, tokenizer: str = WORD_LEVEL, end_id: int = 2) -> list[int]:
    return [
        *TOKENIZERS[tokenizer].encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture
def folder(spark, tmp_path):
    docs_df = make_documents_df(spark, reversed(list(enumerate(SHORT_TEXTS))))
    write_tokens(
        docs_df,
        str(tmp_path / "two words"),
        Encoding.load(WORD_LEVEL, 2, by_word=True),
        files=4,
    )
    return tmp_path / "two words"


def test_files_are_readable_with_plain_zstandard_and_dictionary_improves_compression(
    folder,
):
    dictionary = (folder / "dictionary.zstd").read_bytes()
    manifest = json.loads((folder / "manifest.json").read_text())
    assert manifest["dictionary_sha256"] == sha256(dictionary).hexdigest()
    assert (manifest["documents"], manifest["tokens"]) == (
        600,
        sum(len(ids_of(text)) for text in SHORT_TEXTS),
    )

    files = {
        path.name: path.read_bytes() for path in sorted((folder / "frames").iterdir())
    }
    index = pq.read_table(folder / "index").sort_by("doc_id").to_pylist()
    frames = [files[row["file"]][row["offset"] :][: row["length"]] for row in index]
    assert len(files) == 4 and b"".join(frames) == b"".join(files.values())

    arrays = list(
        map(
            zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            ).decompress,
            frames,
        )
    )
    assert [np.frombuffer(ids, manifest["dtype"]).tolist() for ids in arrays] == list(
        map(ids_of, SHORT_TEXTS)
    )
    frames_without_dictionary = map(
        zstandard.ZstdCompressor(write_checksum=True).compress, arrays
    )
    assert sum(map(len, frames)) < 0.85 * sum(map(len, frames_without_dictionary))


def test_read_tokens_filters_documents_and_ignores_orphaned_files(spark, folder):
    (folder / "frames" / "0000000-999999.bin").write_bytes(
        b"made up, as if left by a lost executor"
    )
    result = collect_by_doc_id(
        read_tokens(spark, str(folder), "doc_id IN (3, 4, 9, 599)")
    )
    assert {doc_id: row.ids for doc_id, row in result.items()} == {
        doc_id: ids_of(SHORT_TEXTS[doc_id]) for doc_id in (3, 4, 9, 599)
    }


def test_detects_corruption_and_refuses_to_overwrite(spark, folder):
    with pytest.raises(FileExistsError):
        write_tokens(
            make_documents_df(spark, []), str(folder), Encoding.load(WORD_LEVEL, 2)
        )
    # Deliberately corrupt a frame, then the dictionary.
    row = pq.read_table(folder / "index").sort_by("doc_id").to_pylist()[0]
    content = bytearray((folder / "frames" / row["file"]).read_bytes())
    content[row["length"] - 1] ^= 1
    (folder / "frames" / row["file"]).write_bytes(content)
    with pytest.raises(zstandard.ZstdError):
        list(TokenReader(str(folder)).read([row]))
    (folder / "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        read_tokens(spark, str(folder))


@pytest.mark.parametrize(
    ("tokenizer", "by_word", "end_id"),
    [(WORD_LEVEL, True, 2), (BYTE_LEVEL, False, 70_000)],
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer, by_word, end_id
):
    hot_key_rows = [(7, generate_text(seed % 20, 5)) for seed in range(60)]
    rows = [
        (99, generate_text(4, 100_000)),
        *enumerate(EDGE_CASE_TEXTS),
        *hot_key_rows,
        (None, "no id"),
        (-5, "one"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    write_tokens(
        docs_df,
        str(tmp_path / "out"),
        Encoding.load(tokenizer, end_id, by_word=by_word),
        files=6,
    )
    stored_rows = read_tokens(spark, str(tmp_path / "out")).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0] + [row.n_tokens for row in stored_rows[:-1]]
    ).tolist()
    expected = [(str(doc_id), ids_of(text, tokenizer, end_id)) for doc_id, text in rows]
    assert sorted((str(row.doc_id), row.ids) for row in stored_rows) == sorted(expected)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text()
        | st.text(st.characters(max_codepoint=0x560))
        | st.text(" \n'sSÉİΣß\u0301.,<|1")
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    (arrays,) = WORD_LEVEL_SERIALIZER(pa.array(texts, pa.string()))
    assert [np.frombuffer(ids, "<u2").tolist() for ids in arrays] == list(
        map(ids_of, texts)
    )


def test_per_word_encoding_matches_tokenizer_across_code_points():
    text = " ".join(
        f"{letter} a{letter}{letter}, {letter}B?!" for letter in map(chr, range(0x600))
    )
    assert np.frombuffer(
        WORD_LEVEL_SERIALIZER(pa.array([text]))[0][0], "<u2"
    ).tolist() == ids_of(text)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoding.load(BYTE_LEVEL, 2, by_word=True)


def test_round_trip_query_reports_offsets_token_counts_and_checksums(spark, corpus):
    result = collect_by_doc_id(queries.token_file_round_trip(spark, corpus))
    offset = 0
    for doc in read_documents(corpus):
        ids = ids_of(doc["text"])
        assert result.pop(doc["doc_id"])[1:] == (
            offset,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        offset += len(ids)
    assert not result
