"""Encoding and packing against the tokenizer library."""

import os

import numpy as np
import tokenizers

from arborist.llm.bpe import encode_texts
from arborist.llm.packing import best_cuts, pack_documents

TEXTS = [
    None, "", " ", "Don't stop; it's 12,345 o'clock!", "ΑΣ ΟΔΟΣ Σ İ ß x²Ⅷ", "e\u0301 A\u030a", "a<|endoftext|>b",
    "日本語 😀👩‍👧", "hello" * 400, "a\x1cb\x85c_d  e\n\nf", "the end. " * 900,
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_and_decoded_texts_equal_the_librarys(corpus):
    library = tokenizers.Tokenizer.from_file(path("word_bpe_49k.json"))
    for row in encode_texts(corpus(enumerate(TEXTS)), path("word_bpe_49k.json")).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packed_pieces_hold_every_token_once_and_in_order(corpus):
    library = tokenizers.Tokenizer.from_file(path("byte_bpe_50k.json"))
    pieces = pack_documents(corpus(enumerate(TEXTS)), path("byte_bpe_50k.json"), 64).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = library.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids and set(own.doc_tokens) == {len(ids)}
        assert (own.start == np.cumsum([0, *own.length[:-1]])).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == np.cumsum([0, *own.length[:-1]])).all() and own.length.sum() <= 64


def test_long_white_space_is_packed_like_any_text(corpus):
    text = "one. " + " \n" * 600_000 + "<|endoftext|>two"
    ids = tokenizers.Tokenizer.from_file(path("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids + [0]
    pieces = pack_documents(corpus([(1, text)]), path("byte_bpe_50k.json")).collect()
    whole = b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.start))
    assert np.frombuffer(whole, "<u4").tolist() == ids


def test_cuts_cost_the_least():
    rng = np.random.default_rng(1)
    for _ in range(100):
        nodes = np.cumsum([0, *rng.integers(1, 6, 12)]).tolist()
        costs = rng.integers(0, 5, 13).tolist()
        best = [0] + [10**9] * 12
        for j in range(1, 13):
            reach = [i for i in range(j) if nodes[j] - nodes[i] <= 9]
            best[j] = min(best[i] + 9 - nodes[j] + nodes[i] for i in reach) + costs[j]
        cuts = best_cuts(nodes, costs, 9)
        total = sum(9 - b + a + costs[nodes.index(b)] for a, b in zip([0, *cuts], cuts))
        assert total == best[-1] and cuts[-1] == nodes[-1]
