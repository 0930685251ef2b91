"""Files of token ids: exact round trips and the layout by byte planes."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import odd_texts
from wordgap.llm.id_files import END_ID, IdFileReader, IdFileWriter, read_id_files, write_id_files
from wordgap.llm.token_ids import tokenizer_path


def test_round_trip_of_one_file(tmp_path):
    rng = np.random.default_rng(5)
    docs = [(i, rng.integers(0, 2**32, n, dtype=np.uint32)) for i, n in enumerate([0, 1, 9, 10, 11, 0, 95])]
    writer = IdFileWriter(str(tmp_path), block_ids=10)
    for doc_id, ids in docs:
        writer.add(doc_id, ids)
    writer.close()
    reader = IdFileReader(writer.path)
    found = list(reader.documents())
    assert [(doc_id, ids.tolist()) for doc_id, _, ids in found] == [(i, ids.tolist()) for i, ids in docs]
    everything = np.concatenate([ids for _, ids in docs])
    for start, stop in ((0, 0), (3, 4), (8, 31), (0, len(everything))):
        assert reader.ids(start, stop).tolist() == everything[start:stop].tolist()


def test_a_file_without_documents(tmp_path):
    writer = IdFileWriter(str(tmp_path))
    writer.close()
    assert list(IdFileReader(writer.path).documents()) == []


def test_another_file_is_refused(tmp_path):
    (tmp_path / "x").write_bytes(b"0" * 100)
    with pytest.raises(ValueError):
        IdFileReader(str(tmp_path / "x"))


@pytest.mark.parametrize("file_ids", [1, 500, 1 << 26])
def test_round_trip_of_a_table(odd_docs, tmp_path, file_ids):
    files = write_id_files(odd_docs, str(tmp_path / "out"), file_ids=file_ids, block_ids=64)
    rows = read_id_files(files, with_ids=True).orderBy("start").collect()
    encode = Tokenizer.from_file(tokenizer_path()).encode
    expected = sorted(
        ((doc_id is None, doc_id or 0), encode(text or "", add_special_tokens=False).ids + [END_ID])
        for doc_id, text in odd_texts())
    assert sorted(((row.doc_id is None, row.doc_id or 0), np.frombuffer(row.ids, "<u4").tolist())
                  for row in rows) == expected
    start = 0
    for row, (key, _) in zip(rows, expected):
        assert row.start == start and (row.doc_id is None, row.doc_id or 0) == key
        assert (row.n_tokens, row.ids_crc32) == (len(row.ids) // 4, zlib.crc32(row.ids))
        start += row.n_tokens


def test_empty_table(no_docs, tmp_path):
    assert read_id_files(write_id_files(no_docs, str(tmp_path / "out"))).collect() == []
