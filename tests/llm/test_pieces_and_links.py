"""Piece ids against the library that defines them, and token links against all pairs worked out by hand."""

import base64
import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quire.llm import token_links
from quire.llm.byte_bpe import SPLIT_PATTERN
from quire.llm.piece_bpe import PieceCodec, encode_texts


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def codec():
    with open(path("piece_bpe_32k.model"), "rb") as file:
        return PieceCodec(file.read())


def made_up_texts(pieces):
    rng = random.Random(5)
    alphabets = ["abcdefgh'stm  \n12é漢字🙂", "▁ ▁a\t\r\n;)", "ethanior", " \n", "(){};\r\n ,.\"'*/", pieces]
    texts = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(1, 60))) for _ in range(500)]
    texts += ["".join(rng.choice(a) for _ in range(rng.randint(1, 200))) for a in alphabets for _ in range(200)]
    texts += ["".join(rng.choice("ethanior") for _ in range(20_000)), " " * 999, " " * 33 + "a", "a" * 999, "<s> x </s> <0x0A>", "\x00"]
    return texts + ["".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x11000)]))]


def test_ids_are_those_of_the_library_and_decode_alike(codec, library):
    for text in made_up_texts(list(codec.ids)):
        ids = codec.encode(text)
        assert ids == library.encode(text)
        assert codec.decode(ids) == library.decode(ids)


def test_every_document_is_encoded(odd_docs, no_docs, odd_texts, library):
    rows = {r.doc_id: r for r in encode_texts(odd_docs, path("piece_bpe_32k.model")).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_eos=True)
        assert (rows[3 * i - 7].ids, rows[3 * i - 7].decoded) == (ids, library.decode(ids))
    assert encode_texts(no_docs, path("piece_bpe_32k.model")).count() == 0


@pytest.fixture(scope="module")
def token_bytes(library):
    """Ids and bytes of a text's tokens under both vocabularies, from their libraries."""
    with open(path("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def written(i):
        piece = library.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if library.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(text):
        if not text:
            return [], []
        a = [(i, encoding.decode_single_token_bytes(i)) for i in encoding.encode_ordinary(" " + text)]
        b = [(i, written(i)) for i in library.encode(text)]
        same = b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode()
        return (a, b) if same else ([], [])

    return tokens


def spans(tokens):
    at = 0
    for i, data in tokens:
        yield i, at, at + len(data)
        at += len(data)


def links_and_groups(a, b):
    a, b = list(spans(a)), list(spans(b))
    links = [(i, j) for i, start, end in a for j, first, last in b if start < last and first < end]
    ends = sorted({end for *_, end in a} & {end for *_, end in b})
    groups = []
    for start, end in zip([0, *ends], ends, strict=False):
        groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in (a, b)))
    return links, ";".join(groups)


@pytest.mark.parametrize("block_links", [token_links.BLOCK_LINKS, 1])
def test_links_are_all_overlapping_pairs(spark, no_docs, odd_texts, token_bytes, block_links, monkeypatch):
    monkeypatch.setattr(token_links, "BLOCK_LINKS", block_links)
    texts = [t for t in odd_texts if len(t or "") < 4000] + ["a▁b", "tab\t x\r\n\r\n  y;\r z", "naïve café\n\n", " the the the the the", "x  "]
    expected = [links_and_groups(*token_bytes(t)) for t in texts]
    documents = Counter(pair for links, _ in expected for pair in set(links))
    highest = Counter()
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"a": F.lit(1), "block": F.lit(2)})
    rows = token_links.align_tokens(docs.repartition(3), path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        links, groups = expected[row.doc_id]
        a, b = token_bytes(texts[row.doc_id])
        assert (row.n_a, row.n_b, row.n_links, row.groups) == (len(a), len(b), len(links), groups)
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.n_best == sum(documents[pair] == highest[pair[0]] for pair in links)
        assert row.count_sum == sum(documents[pair] for pair in links)
    index = token_links.link_index(docs, path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model"), F.sha2("groups", 256))
    total = Counter(pair for links, _ in expected for pair in links)
    counts = {(r.a, r.b): (r.documents, r.links) for r in token_links.pair_counts(index).collect()}
    assert counts == {pair: (documents[pair], total[pair]) for pair in total}
    assert token_links.align_tokens(no_docs, path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model")).count() == 0


def test_tokens_of_long_texts_are_linked_too(spark, odd_texts, token_bytes):
    long = max((t for t in odd_texts if t), key=len)
    a, b = token_bytes(long)
    row = token_links.align_tokens(
        spark.createDataFrame([("long", long)], "doc_id string, text string"), path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model"), F.sha2("groups", 256)
    ).first()
    ends = {end for *_, end in spans(a)}, {end for *_, end in spans(b)}
    assert (row.doc_id, row.n_a, row.n_b, row.n_groups, row.n_links) == ("long", len(a), len(b), len(ends[0] & ends[1]), len(ends[0] | ends[1]))
    assert len(row.groups) == len(sha256().hexdigest())
