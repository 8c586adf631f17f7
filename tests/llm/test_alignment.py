"""Token alignment against a plain version that works through one text after another.

All texts are made up for the tests.
"""

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from auditlake.llm.alignment import align_tokenizers
from auditlake.llm.packing import tokenizer_file

BYTE_LETTERS = {c: b for b, c in zip(
    [*range(33, 127), *range(161, 173), *range(174, 256), *range(33), *range(127, 161), 173],
    [*map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]), *map(chr, range(256, 324))], strict=True)}
COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def plain_alignment(texts):
    """Every document's columns, and the documents of every linked pair, by the definition."""
    first = Tokenizer.from_file(tokenizer_file())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(name="piece_bpe_32k.model"))
    aligned = []
    for text in texts:
        spaced = f" {text or ''}"
        sides = []
        for ids, spell in ((first.encode(spaced, add_special_tokens=False).ids,
                            lambda i: bytes(BYTE_LETTERS[c] for c in first.id_to_token(i))),
                           (second.encode(text or ""), lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)])
                            if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())):
            words = [spell(i) for i in ids]
            sides.append((ids, words, {sum(map(len, words[:n + 1])): n + 1 for n in range(len(words))}))
        groups = []
        if text and all(b"".join(words) == spaced.encode() for _, words, _ in sides):
            a = b = 0
            for end in sorted(set(sides[0][2]) & set(sides[1][2])):
                groups.append((sides[0][0][a:sides[0][2][end]], sides[1][0][b:sides[1][2][end]]))
                a, b = sides[0][2][end], sides[1][2][end]
        aligned.append(groups)
    pairs = Counter(pair for groups in aligned for pair in {(a, b) for x, y in groups for a in x for b in y})
    most = {}
    for (a, _), n in pairs.items():
        most[a] = max(most.get(a, 0), n)
    rows = []
    for groups in aligned:
        links = [(a, b) for x, y in groups for a in x for b in y]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                     sum(pairs[p] == most[p[0]] for p in links), sum(pairs[p] for p in links),
                     hashlib.sha256(text.encode()).hexdigest() if text else "", text))
    return rows, pairs


@pytest.mark.parametrize("frequent_pairs", [1 << 20, 40, 0])
def test_alignment_equals_the_plain_one(spark, frequent_pairs):
    rng = random.Random(3)
    words = ["the", "Internationalisation", "ünï", "日本語", "😀", "x=1;", "  ", "\n\n", "don't", "12345", "aaaaaaa", "<|endoftext|>", "A", "<s>"]
    texts = ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randint(1, 30))) for _ in range(60)]
    texts += [None, "", " ", "a▁b", "\x00", texts[0], texts[0], " " * 3001 + "x", "word " * 3000, "one<0x41>two"]
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id int, text string, row string, n_a int").repartition(5)
    found = align_tokenizers(docs, tokenizer_file(), tokenizer_file(name="piece_bpe_32k.model"), frequent_pairs=frequent_pairs)
    want, pairs = plain_alignment(texts)
    got = found.documents.collect()
    assert found.documents.columns == ["doc_id", *COLUMNS, "groups"]
    assert Counter(map(tuple, got)) == Counter((i if i % 9 else None, *row) for i, row in enumerate(want))
    assert {(r["a_id"], r["b_id"]): r["documents"] for r in found.pairs.collect()} == {p: n for p, n in pairs.items()}


def test_an_empty_table_has_no_tokens(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = align_tokenizers(docs, tokenizer_file(), tokenizer_file(name="piece_bpe_32k.model"), keep_groups=False)
    assert found.documents.columns == ["doc_id", *COLUMNS]
    assert found.documents.count() == found.pairs.count() == 0
