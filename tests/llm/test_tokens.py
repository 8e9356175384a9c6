import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from signalframe.llm.pieces import MODEL_FILE, encode_pieces
from signalframe.llm.token_files import VOCABULARY_FILE, KnownWords, cut_words, encode_words, pack, read_token_files, token_starts, unpack, write_token_files
from signalframe.llm.words import split_words

FOLDER = os.environ["TOKENIZER_DIR"]

# made-up texts with odd spacing, markers, control strings and rare characters
ODD = [
    None, "", " ", "   ", "a", " a", "a ", "a  b   c", "\n", "a\nb\n\n c\t\td", "▁", "a▁b ▁ c", "<s> </s> <unk> <0x0A>",
    "naïve Ünïcödé ß ŒŁ", "日本語 テキスト", "🙂🙂 👩‍👩‍👧", "a\x00b \x00", "é ́x", "It's WE'LL don't", "<|endoftext|> x<|endoftext|>y",
    "12345 67", "a b c\x85d\x1ce", "%%% $$$ *** !!", "x" * 5000, "word " * 30000,
]


def test_pieces_equal_the_library(documents, prose):
    texts = ODD + [prose(50) for _ in range(30)] + ["same text"] * 3
    processor = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, MODEL_FILE))
    found = {r.doc_id: r for r in encode_pieces(documents(list(enumerate(texts))), os.path.join(FOLDER, MODEL_FILE)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids, text
        assert found[i].n_tokens == len(ids)
        assert found[i].decoded == processor.decode(ids)


def test_pieces_of_no_rows(documents):
    assert encode_pieces(documents([]), os.path.join(FOLDER, MODEL_FILE)).count() == 0


@pytest.mark.parametrize("size", [0, 1, 3, 4, 5, 1000])
def test_packed_integers_come_back(size):
    values = np.random.default_rng(size).integers(0, 1 << 32, size, np.uint64) >> np.random.default_rng(1).integers(0, 32, size).astype(np.uint64)
    values = values.astype("<u4")
    assert unpack(*pack(values), size).tolist() == values.tolist()


def test_token_files_equal_the_library(documents, prose):
    texts = ODD + [prose(40) for _ in range(30)] + ["same text"] * 2
    rows = [(i * 37 % 1009 - 100, t) for i, t in enumerate(texts)]
    files, by_rank = write_token_files(documents(rows), os.path.join(FOLDER, VOCABULARY_FILE))
    found = {r.doc_id: r for r in read_token_files(files, by_rank).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, VOCABULARY_FILE))
    start = 0
    for doc_id, text in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))), text
        start += len(ids)
    order = [(r.part, r.before) for r in files.orderBy("doc_id").collect()]
    assert order == sorted(order)


def test_token_files_of_odd_tables(documents):
    path = os.path.join(FOLDER, VOCABULARY_FILE)
    assert read_token_files(*write_token_files(documents([]), path)).count() == 0
    rows = read_token_files(*write_token_files(documents([(None, "a"), (4, "b"), (4, "b"), (None, None)]), path)).collect()
    assert sorted(r.start for r in rows) == [0, 1, 3, 5] and sorted(r.n_tokens for r in rows) == [1, 2, 2, 2]


def test_token_files_refuse_tokens_with_white_space(documents):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(documents([(1, "a b")]), os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_words_with_and_without_punctuation_are_encoded_once():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, VOCABULARY_FILE))
    known = KnownWords(tokenizer, np.dtype("<u2"))
    known.places(cut_words(split_words(pa.array(["end end. end, (end) the-end", "end", None, "."])), token_starts(tokenizer)))
    assert len(known.hashes) == len(["end", ".", ",", "(end", ")", "the", "-end"])


@pytest.mark.parametrize("words", [[], ["a"], ["it's", "<|endoftext|>", "e\u0301", "\u0301x", "12"] * 200, ["a\x01b", "\x01", "c"]])
def test_words_encoded_together_have_their_own_ids(words):
    """Made-up words; the last ones hold the mark that stands between words."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, VOCABULARY_FILE))
    ids, size = encode_words(tokenizer, words)
    own = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert ids.tolist() == sum(own, []) and size.tolist() == [len(i) for i in own]


def test_cut_words_keep_the_ids_of_the_text():
    """Made-up texts of letters, marks, special tokens and combining characters in any order."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, VOCABULARY_FILE))
    rng, parts = np.random.default_rng(3), [*"aZé1'.,|<>=-_$ \u0301\u0338»", "'s", "<|endoftext|>", "'ll", "<|", "|>"]
    texts = ["".join(rng.choice(parts, 30)) for _ in range(3000)]
    words = cut_words(split_words(pa.array(texts)), token_starts(tokenizer))
    data = words.data.tobytes()
    for text, a, b in zip(texts, words.first, words.first[1:]):
        own = [data[i:j].decode() for i, j in zip(words.start[a:b], words.end[a:b])]
        assert encode_words(tokenizer, own)[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
