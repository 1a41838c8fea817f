import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm.byte_tokens import ByteTokens
from fleetpulse.llm.chunked_bpe import ChunkedBpe, cut_places, encode_and_decode
from fleetpulse.llm.packing import hilbert_keys, pack
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def texts(data_root):
    import pyarrow.parquet as pq

    stored = pq.read_table(f"{data_root}/sf0.01/documents.parquet").column("text").to_pylist()
    return [t for t in ODD_TEXTS if t is not None] + stored[:300]


def test_byte_ids_equal_the_tokenizers_library(texts, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library, own = Tokenizer.from_file(path), ByteTokens(open(path).read(), remember=1000)
    for text in texts:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_chunked_ids_equal_the_tokenizers_library(texts, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    library, own = Tokenizer.from_file(path), ChunkedBpe(open(path).read(), words=1000, chunks=50)
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == (len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))


def test_shared_passages_are_cut_alike():
    passage = "".join(random.Random(3).choices("abcdefgh ", k=6000))
    one, two = ("q" * 37 + passage), ("zz" * 101 + passage)
    ends = [{len(t) - p for p in cut_places(t)} for t in (one, two)]
    assert len(ends[0] & ends[1]) >= 3


def test_encoded_frame_handles_odd_rows(spark, odd_documents, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    rows = encode_and_decode(odd_documents, path).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for r in rows:
        ids = library.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_and_decode(odd_documents.limit(0), path).count() == 0


def test_hilbert_curve_steps_to_a_neighbour():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("length", [16, 1024])
def test_every_token_is_packed_once_without_padding(spark, odd_documents, tokenizers_dir, length):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pack(odd_documents.where("doc_id <> 5"), path, length).collect():
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
    assert len(documents) == len(ODD_TEXTS) - 1
    for doc_id, pieces in documents.items():
        ids = library.encode(ODD_TEXTS[doc_id] or "", add_special_tokens=False).ids + [0]
        assert b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start)) == np.array(ids, "<u4").tobytes()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    for pieces in sequences.values():
        end = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= length and end & (end - 1) == 0


def test_packing_an_empty_table(odd_documents, tokenizers_dir):
    assert pack(odd_documents.limit(0), f"{tokenizers_dir}/byte_bpe_50k.json").count() == 0
