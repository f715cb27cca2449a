"""Token ids and counts against the libraries that define them."""

import base64
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from quire.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, encode_texts
from quire.llm.token_count import TokenCounter, count_tokens


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def reference_codec():
    with open(path("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    rng = random.Random(1)
    texts = ["".join(rng.choice("abcdefgh'stm  \n12é漢字🙂") for _ in range(rng.randint(1, 300))) for _ in range(300)]
    texts += ["".join(rng.choice("ethanior") for _ in range(3000)), "a" * 999, "<|endoftext|> b<|startoftext|>", "ΑΣ ΣΑΣ İ ǅ"]
    return texts + [" ".join(map(chr, range(1, 0x2100)))]


def test_ids_are_those_of_the_library_and_decode_to_the_text(reference_codec):
    with open(path("byte_bpe_50k.tiktoken"), "rb") as file:
        codec = BytePairCodec(file.read())
    for text in made_up_texts():
        ids = codec.encode(text)
        assert ids == reference_codec.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_every_document_is_encoded(odd_docs, no_docs, odd_texts, reference_codec):
    rows = {r.doc_id: r for r in encode_texts(odd_docs, path("byte_bpe_50k.tiktoken")).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        assert rows[3 * i - 7].ids == reference_codec.encode_ordinary(text or "")
        assert bytes(rows[3 * i - 7].decoded) == (text or "").encode()
    assert encode_texts(no_docs, path("byte_bpe_50k.tiktoken")).count() == 0


def test_counts_are_those_of_the_library(odd_docs, no_docs, odd_texts):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    with open(path("word_bpe_49k.json"), encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    texts = made_up_texts()
    assert counter.count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    rows = {r.doc_id: r for r in count_tokens(odd_docs, path("word_bpe_49k.json"), limit=50).collect()}
    for i, text in enumerate(odd_texts):
        row, n = rows[3 * i - 7], len(library.encode(text or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), n, n > 50)
    assert count_tokens(no_docs, path("word_bpe_49k.json"), 50).count() == 0
