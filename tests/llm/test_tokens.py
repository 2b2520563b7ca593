"""Encoders, token files and packing against the tokenizer libraries."""

import hashlib
import random
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillroll.llm import library_tokens, queries
from tillroll.llm.curve_packing import BITS, SPREAD, curve_places, cut, hilbert_keys, pack_documents, tail_lengths
from tillroll.llm.library_tokens import PartEncoder, load_encoder
from tillroll.llm.prefix_tokens import load_encoder as load_prefix_encoder
from tillroll.llm.token_files import block_starts, read_index, read_tokens, write_token_files
from tillroll.sources.storage import OutputExistsError

ODD = ["", " ", "  ", "   a   b  ", "\t\n x\r\n", "ﬁ Å 中文字 😀😀 a▁b ▁ ▁▁x", "<s></s><unk><0x41>", "a" * 300, "\x00\x01",
       "é ́", "aaab" * 30, "====----====   ####", "it's we'll", "x\n \n y\n\n z \n", "<|endoftext|> a<|endoftext|>",
       "a \u00a0 \u00a0 b", "a\n\u00a0\u00a0b", "word\x1cnext \x1d a\x1e, \x1f"]


def test_prefix_encoder_equals_library(tokenizer_dir, spark, data_dir):
    model = str(tokenizer_dir / "piece_bpe_32k.model")
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=model), load_prefix_encoder(model)
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).select("text").collect()
    for text in ODD + [d.text for d in docs]:
        ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
        assert ids == library.encode(text)
        assert encoder.decode(ids) == library.decode(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_part_encoder_equals_library(tokenizer_dir, name):
    file = str(tokenizer_dir / name)
    texts = ODD + [" ".join(ODD)]
    want = [e.ids for e in Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in load_encoder(file).encode(texts)] == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_parts_of_any_text_encode_alike(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(library_tokens, "KEPT_BYTES", 5000)
    monkeypatch.setattr(library_tokens, "PARTS", 100)
    # Texts made up for the test: white space of all kinds beside letters, marks and other characters.
    pieces = [*" \n \n \t\r\x0b\x1c\x85\u00a0\u2003\u2028\u3000\0abZéßİΣς中。’”»°-_.,;:!?)]}*&%$#'(<|12²½\u0301", "'s", "the", "ing"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(3000)] + [None]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    encoder = PartEncoder(tokenizer, spaces_count=name.startswith("byte"))
    want = [e.ids for e in tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    found = [ids for start in range(0, len(texts), 500) for ids in encoder.encode(texts[start:start + 500])]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == want


def test_a_word_is_encoded_once_whatever_marks_follow(tokenizer_dir):
    encoder = PartEncoder(Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json")), spaces_count=True)
    model, words = encoder.model, []
    encoder.model = SimpleNamespace(tokenize=lambda word: words.append(word) or model.tokenize(word))
    encoder.encode(["More tea, tea. tea; cake\n", "More tea! cake"])
    encoder.encode(["More cake."])
    assert sorted(words) == ["More", "Ġcake", "Ġtea"]


def test_piece_round_trip(spark, odd_dir, tokenizer_dir):
    library = sentencepiece.SentencePieceProcessor(model_file=str(tokenizer_dir / "piece_bpe_32k.model"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for d in spark.read.parquet(f"{odd_dir}/documents.parquet").collect():
        ids = library.encode(d.text or "")
        want.append((d.doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in queries.piece_round_trip(spark, odd_dir).collect())


def test_token_files(spark, tmp_path, tokenizer_dir):
    file, path = str(tokenizer_dir / "word_bpe_49k.json"), str(tmp_path / "ids")
    rows = [(5, "five words"), (None, "no id"), (1, None), (2, "same"), (2, "same"), (9, "long text " * 5000), (3, "")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, file, end_id=2)
    encode = lambda text: Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids + [2]
    starts = {r.block: r.before for r in block_starts(read_index(spark, path)).collect()}
    read = sorted(read_tokens(spark, path).collect(), key=lambda r: starts[r.block] + r.start)
    assert [r.doc_id for r in read] == [None, 1, 2, 2, 3, 5, 9]
    assert [starts[r.block] + r.start for r in read] == np.cumsum([0] + [r.n_tokens for r in read])[:-1].tolist()
    want = sorted((str(key), encode(text)) for key, text in rows)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in read) == want
    assert [r.doc_id for r in read_tokens(spark, path, [9]).collect()] == [9]
    with pytest.raises(OutputExistsError):
        write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, file, end_id=2)


def test_token_files_of_nothing(spark, tmp_path, tokenizer_dir):
    path = str(tmp_path / "ids")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path,
                      str(tokenizer_dir / "word_bpe_49k.json"), end_id=2)
    assert read_tokens(spark, path).count() == 0


def test_token_files_of_table(spark, data_dir, tokenizer_dir):
    sf, library = str(data_dir / "sf0.001"), Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    want, start = [], 0
    for d in spark.read.parquet(f"{sf}/documents.parquet").orderBy("doc_id").collect():
        ids = library.encode(d.text or "", add_special_tokens=False).ids + [2]
        want.append((d.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in queries.token_id_files(spark, sf).collect()) == want


def test_hilbert_neighbours():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()  # the curve goes from each cell to one beside it


def test_cut_fills_sequences():
    assert tail_lengths(13) == [8, 4, 1]
    pieces = list(cut(iter([(0, 5), (1, 40), (2, 1), (3, 7)]), 16))
    used = defaultdict(int)
    for _, _, length, sequence, offset in pieces:
        assert offset == used[sequence]
        used[sequence] += length
    assert list(used.values()) == [16, 16, 16, 4, 1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_packed_ids_are_whole(spark, data_dir, tokenizer_dir, folder):
    file = str(tokenizer_dir / "byte_bpe_50k.json")
    docs = spark.read.parquet(str(data_dir / folder / "documents.parquet"))
    docs = docs.withColumn("row", docs.doc_id * 0 + 1).withColumn("length", docs.n_chars)
    pieces = pack_documents(docs, file, end_id=1).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length * 4 == len(p.ids)
        by_sequence[p.sequence_id].append((p.offset, p.length))
        by_doc[p.doc.doc_id].append((p.start, p.ids, p.doc_tokens))
    for parts in by_sequence.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 2048 and total & (total - 1) == 0
    want = defaultdict(bytes)
    for d in docs.collect():
        want[d.doc_id] += np.array(library_ids(file, d.text) + [1], "<u4").tobytes()
    assert want.keys() == by_doc.keys()
    for key, parts in by_doc.items():
        assert sum(len(ids) for _, ids, _ in parts) == len(want[key])
        if len({n for *_, n in parts}) == 1 and sum(len(ids) for _, ids, _ in parts) == 4 * parts[0][2]:
            assert b"".join(ids for _, ids, _ in sorted(parts)) == want[key]


_LIBRARY = {}


def library_ids(file, text):
    if file not in _LIBRARY:
        _LIBRARY[file] = Tokenizer.from_file(file)
    return _LIBRARY[file].encode(text or "", add_special_tokens=False).ids


def test_places_follow_each_documents_mean():
    random = np.random.default_rng(3)
    signs = random.choice([-1, 1], (50, 3)).astype(np.float32)
    documents = [random.integers(0, 50, length).astype("<u4") for length in (1, 700, 2, 31, 1)]
    cells = [np.clip((signs[ids].mean(axis=0) / SPREAD + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1) for ids in documents]
    assert curve_places(documents, signs).tolist() == hilbert_keys(np.array(cells)).tolist()
    assert curve_places([], signs).tolist() == []
