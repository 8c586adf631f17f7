"""Corpus operators on texts, against brute force, exact round trips and held-out accuracy.

All texts, names, numbers and credentials here are made up for the tests.
"""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import auditlake.llm
from auditlake.llm.crf import ChainModel
from auditlake.llm.language import identify_language, learn_languages
from auditlake.llm.licences import known_licences, match_licences
from auditlake.llm.packing import balanced_windows, pack_documents, tokenizer_file
from auditlake.llm.personal_data import find_patterns, find_personal_data, learn_tagger, mask_personal_data
from auditlake.llm.secrets import find_secrets, read_ledger, scan_versions
from auditlake.llm.simhash import BKForest, drop_near_duplicates, near_duplicates, simhash
from auditlake.llm.spans import clear_of, left_by

DOCS = "doc_id long, text string, lang string, source string, print int"
ODD = [(1, None, None, None, 1), (2, "", "en", "a", 1), (3, "   \n ", "en", "a", 2), (4, "word " * 30000, "en", None, 3),
       (5, "same text here", "en", "b", 4), (5, "same text here", "en", "b", 4), (6, "same text here", None, "b", 5),
       (None, "no id at all", "en", "b", 6), (7, "ünï çödé 日本語 😀 <|endoftext|>  x", "de", "c", 7)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, repeated rows, and a column named like an internal one."""
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_windows_are_near_equal_and_within_capacity():
    rng = random.Random(1)
    sizes = [rng.randint(1, 512) for _ in range(600)]
    windows = balanced_windows(sizes, 2048)
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(600))
    assert max(sums) <= 2048 and max(sums) - min(sums) < 64


def test_packing_gives_every_token_back(odd, none):
    rows = pack_documents(odd, tokenizer_file()).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = Counter((r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1])) for r in ODD)
    pieces, open_ = Counter(), {}
    for r in sorted(rows, key=lambda r: (r["doc_id"] or 0, r["start"], r["sequence_id"], r["offset"])):
        pieces[r["doc_id"], r["start"], tuple(r["ids"])] += 1
        assert len(r["ids"]) == r["length"]
        open_.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for (doc_id, ids), n in want.items():
        start = 0
        while start < len(ids):
            piece = next(p for d, s, p in pieces if d == doc_id and s == start and ids[s:s + len(p)] == p)
            assert pieces[doc_id, start, piece] == n
            start += len(piece)
    for parts in open_.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert pack_documents(none, tokenizer_file()).count() == 0


def slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_matches_its_definition():
    for text in [None, "", " \n", "One", "one TWO", "a b c", "É a\tb c\x0bd É a b", "x y z " * 500]:
        assert simhash(text) == slow_simhash(text)


def brute_components(prints, cells, radius):
    top = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(len(prints)):
                near = cells[i] == cells[j] and (prints[i] ^ prints[j]).bit_count() <= radius
                if near and top[i] > top[j]:
                    top[i] = top[j]
                    changed = True
    return top


def test_bk_trees_find_every_link():
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(8)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(16), rng.randint(0, 5))) for c in centres for _ in range(25)})
    cells = sorted(rng.randrange(2) for _ in prints)
    found = BKForest(np.array(cells), np.array(prints, np.uint64)).components(3, at_once=100)
    assert found.tolist() == brute_components(prints, cells, 3)


def test_near_duplicates_match_brute_force(spark, odd, none):
    rng = random.Random(5)
    rows = list(ODD)
    for group in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(80)]
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(80)] = f"w{rng.randrange(300)}"
            rows.append((len(rows) + 10, " ".join(copy), "en", "a", group))
    docs = spark.createDataFrame(rows, DOCS)
    prints = [slow_simhash(r[1]) for r in rows]
    top = brute_components(prints, [0] * len(rows), 3)
    first = {t: min((r[0] for r, u in zip(rows, top, strict=True) if u == t and r[0] is not None), default=None) for t in top}
    want = Counter((r[0], p, first[t]) for r, p, t in zip(rows, prints, top, strict=True))
    got = Counter((r[0], r["print"] % 2 ** 64, r["component_id"]) for r in near_duplicates(docs).collect())
    assert got == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(first.values())
    assert near_duplicates(none).count() == drop_near_duplicates(none).count() == 0


def test_language_is_learned_and_odd_texts_are_undetermined(spark, odd, none):
    rng = random.Random(7)
    syllables = {"en": "the ing and her tion".split(), "fi": "kaa lla ssa nen yks".split()}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(rng.randint(3, 60))), lang, "a", 0)
            for i in range(300) for lang in syllables]
    docs = spark.createDataFrame(rows, DOCS)
    model = learn_languages(docs.filter("doc_id % 5 <> 0"))
    held_out = docs.filter("doc_id % 5 = 0").select(
        F.col("lang").alias("truth"), identify_language(F.col("text"), model).alias("f")).collect()
    assert sum(r["truth"] == r["f"]["lang"] for r in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r["f"]["score"] <= 1 for r in held_out)
    mixed = spark.createDataFrame([("theing andher " * 40 + "kaalla ssanen " * 20,)], "text string")
    words = mixed.select(identify_language(F.col("text"), model)["words"]).first()[0]
    assert words == {"en": 80, "fi": 40}
    odd_ = {r[0]: r[1] for r in odd.select("doc_id", identify_language(F.col("text"), model)["lang"]).collect()}
    assert [odd_[i] for i in (1, 2, 3)] == ["und"] * 3 and odd_[4] in syllables
    assert learn_languages(none) is None
    assert none.select(identify_language(F.col("text"), None)).count() == 0


PARTS = ["a@b", "@", ".", "c.d", "+1", "12", "345", " ", "-", "(", ")", "1.2.3.4", "4111 1111 1111 1111", "255", "é",
         "token", "=", ":", "'", "abcdef0123456789", "AKIA", "ABCDEFGHIJKLMNOP", "api_key", "SECRET", "\n", "+49 30 1234567"]


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def plain_patterns(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    tests = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, fits in tests for m in re.finditer(pattern, text) if fits(m)]


def plain_secrets(text):
    tests = [(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              lambda m: len(m[2]) >= 12), (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), (r"[0-9a-f]+", lambda m: len(m[0]) >= 16)]
    return sorted((m.start(), i, m.end()) for i, (p, fits) in enumerate(tests) for m in re.finditer(p, text, re.A) if fits(m))


def test_patterns_match_plain_expressions():
    rng = random.Random(9)
    for _ in range(4000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12)))
        assert find_patterns(text) == plain_patterns(text), text
        kinds = ("assign", "access", "hex")
        assert [(s, kinds.index(k), e) for k, s, e, base in find_secrets(text) if base] == plain_secrets(text), text


def test_stretches_clear_of_others_match_brute_force():
    rng = random.Random(13)
    for _ in range(300):
        taken = [(a, a + rng.randint(1, 9)) for a in (rng.randrange(40) for _ in range(rng.randint(0, 6)))]
        clear = clear_of(taken)
        for start in range(45):
            for end in (start + 1, start + 5):
                assert clear(start, end) == all(end <= a or b <= start for a, b in taken)
                free = [i for i in range(start, end) if not any(a <= i < b for a, b in taken)]
                assert [i for part in left_by(taken)(start, end) for i in range(*part)] == free


def test_long_texts_of_one_pattern_take_linear_time(spark):
    """A quadratic scan of any of these would run for hours."""
    texts = ["\n" * 1_000_000, "- \n" * 300_000, "eyJ" * 300_000, "Write to ann@example.org or call (555) 010-0123, please. " * 40_000]
    docs = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "doc_id int, version int, text string")
    assert [len(find_secrets(t)) for t in texts] == [0] * 4
    assert match_licences(docs, known_licences(spark)).filter("licence IS NULL").count() == 4
    spans = docs.filter("doc_id = 3").select(F.size(find_personal_data(F.col("text"), learn_tagger()))).first()[0]
    assert spans == 80_000


def test_tagger_adds_spans_and_masks_them(spark, odd, none):
    text = "Write to ann@example.org or call (555) 010-0123, id 111-22-3333. Seen 2024-01-02, order 123456."
    docs = spark.createDataFrame([(text,), (None,)], "text string")
    tagger = learn_tagger()
    found = docs.select(find_personal_data(F.col("text"), tagger)).first()[0]
    assert [(s["kind"], text[s["start"]:s["end"]], s["base"]) for s in found] == [
        ("email", "ann@example.org", True), ("phone", "(555) 010-0123", False), ("national", "111-22-3333", False)]
    masked = docs.select(mask_personal_data(F.col("text"), tagger)).collect()
    assert masked[0][0] == "Write to [email] or call [phone], id [national]. Seen 2024-01-02, order 123456."
    assert masked[1][0] is None
    assert all(not r[0] for r in odd.select(find_personal_data(F.col("text"), tagger)).collect())
    assert none.select(find_personal_data(F.col("text"), tagger)).count() == 0


def test_numbers_beside_others_are_found_one_by_one(spark):
    texts = {"Call +1 617-555-0101, 617-555-0102, (617) 555-0103 or write.": ["+1 617-555-0101", "617-555-0102", "(617) 555-0103"],
             "+1 617-555-0101\n617-555-0102\n617-555-0103\n": ["+1 617-555-0101", "617-555-0102", "617-555-0103"],
             "ids 123-45-6789, 987-65-4320": ["123-45-6789", "987-65-4320"],
             "Pay DE89 3704 0044 0532\n0130 00 now": ["DE89 3704 0044 0532\n0130 00"]}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    tagger = learn_tagger()
    for r in docs.select("text", find_personal_data(F.col("text"), tagger).alias("found")).collect():
        assert [r["text"][s["start"]:s["end"]] for s in r["found"]] == texts[r["text"]]
    masked = docs.filter("text LIKE 'Call%'").select(mask_personal_data(F.col("text"), tagger)).first()[0]
    assert masked == "Call [phone], [phone], [phone] or write."


def plain_viterbi(scores, moves):
    best, back = scores[0], []
    for here in scores[1:]:
        ways = best[:, None] + moves
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + here
    labels = [best.argmax()]
    for came in reversed(back):
        labels.append(came[labels[-1]])
    return labels[::-1]


def test_decoding_matches_plain_viterbi_at_any_length():
    rng = np.random.default_rng(15)
    model = ChainModel(["", "a", "b", "c"], 1)
    model.moves = rng.normal(0, 3, (4, 4))
    lengths = np.array([0, 1, 63, 64, 65, 0, 500, 128, 2, 129, 1000, 0])
    scores = rng.normal(0, 1, (lengths.sum(), 4))
    want = [plain_viterbi(part, model.moves) for part in np.split(scores, np.cumsum(lengths)[:-1]) if len(part)]
    assert model.decode(scores, lengths).tolist() == np.concatenate(want).tolist()


def test_accounts_are_found_whole_at_every_offset(spark):
    accounts = ["CH93 0076 2011 6238 5295 7", "GB82 WEST 1234 5698 7654 32"]
    docs = spark.createDataFrame([("word " * n + f"Pay to {a} by Friday. " + "word " * 70, a) for a in accounts for n in range(130)],
                                 "text string, account string")
    found = docs.select("*", find_personal_data(F.col("text"), learn_tagger()).alias("found")).collect()
    for r in found:
        assert [r["text"][s["start"]:s["end"]] for s in r["found"]] == [r["account"]]


def test_ledger_scans_each_content_once(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    secret = "password = 'abcdefghijkl'"
    first = spark.createDataFrame([("a", 1, secret), ("b", 1, secret), ("b", 1, secret), ("c", 1, None), (None, None, "")],
                                  "path string, version int, text string")
    found = scan_versions(first, ledger)
    assert Counter((r["path"], len(r["spans"])) for r in found.collect()) == {("a", 1): 1, ("b", 1): 2, ("c", 0): 1, (None, 0): 1}
    assert read_ledger(spark, ledger).count() == 2
    second = first.union(spark.createDataFrame([("a", 2, "clean now")], first.schema))
    assert scan_versions(second, ledger).count() == 6
    assert read_ledger(spark, ledger).count() == 3
    assert scan_versions(first.limit(0), ledger).count() == 0


def test_licences_match_as_whole_texts_only(spark, odd):
    mit = ("(C) 2020 Jane Roe\n\nCopyright 2019, 2021 John Doe. All rights reserved.\n" + known_text("MIT").split("\n", 1)[1])
    rows = [(1, mit.upper().replace(",", " ,")), (2, mit + " And more."), (3, None), (4, ""), (5, known_text("BSD-3-Clause")
            .replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ").replace("COPYRIGHT HOLDER", "COPYRIGHT OWNER"))]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("licence", F.lit("clash"))
    found = {r["doc_id"]: r["licence"] for r in match_licences(docs, known_licences(spark)).collect()}
    assert found == {1: "MIT", 2: None, 3: None, 4: None, 5: "BSD-3-Clause"}
    assert match_licences(odd, known_licences(spark)).count() == len(ODD)
    apache = known_text("Apache-2.0")
    terms = apache[:apache.index("APPENDIX")]
    copies = spark.createDataFrame([(apache.replace("\n", "\r\n"),), (terms,), (terms[:2000],)], "text string")
    assert [r["licence"] for r in match_licences(copies, known_licences(spark)).collect()].count("Apache-2.0") == 2


def test_licences_are_known_below_their_usual_titles(spark):
    titles = [("MIT License", "MIT"), ("The MIT License (MIT)", "MIT"), ("# License\n\n(The MIT License)", "MIT"),
              ("BSD 3-Clause License", "BSD-3-Clause"), ("BSD 2-Clause License", "BSD-2-Clause"), ("ISC License", "ISC"),
              ("zlib License", "Zlib"), ("BSD Zero Clause License", "0BSD"), ("The Unlicense", "Unlicense"),
              ("Notes on the MIT License", None), ("ISC License", None)]
    rows = [(i, f"{title}\n\nCopyright (c) 2017 Jane Roe\n" + known_text(name or "MIT")) for i, (title, name) in enumerate(titles)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r["doc_id"]: r["licence"] for r in match_licences(docs, known_licences(spark)).collect()}
    assert found == {i: name for i, (_, name) in enumerate(titles)}


def known_text(name):
    return (Path(auditlake.llm.__file__).parent / "licence_texts" / f"{name}.txt").read_text("utf-8")


def test_probabilities_follow_the_whole_sequence():
    rng = np.random.default_rng(3)
    model = ChainModel(["a", "b", "c"], 8)
    model.moves = rng.normal(0, 2, (3, 3)).astype(np.float32)
    lengths = np.array([1, 0, 64, 65, 700, 3, 128])
    scores = rng.normal(0, 1, (lengths.sum(), 3)).astype(np.float32)
    found, at = model.marginals(scores, lengths), 0
    for length in lengths:
        own, moves = np.exp(scores[at:at + length].astype(float)), np.exp(model.moves.astype(float))
        forward, backward = own.copy(), np.ones_like(own)
        for t in range(1, length):
            forward[t] = own[t] * (forward[t - 1] @ moves)
            forward[t] /= forward[t].sum()
        for t in range(length - 2, -1, -1):
            backward[t] = moves @ (own[t + 1] * backward[t + 1])
            backward[t] /= backward[t].sum()
        want = forward * backward
        assert np.allclose(found[at:at + length], want / want.sum(axis=1, keepdims=True), atol=1e-4)
        at += length


def test_texts_without_spaces_bring_short_passages(spark, monkeypatch):
    import auditlake.llm.language as language
    seen = []
    features = language.word_features
    monkeypatch.setattr(language, "word_features", lambda texts: seen.extend(texts) or features(texts))
    letters = {"xa": "あいうえおかきくけこ", "xb": "가나다라마바사아자차"}
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices(letters[lang], k=20000)), lang, None, i) for i, lang in enumerate(["xa", "xb"] * 10)]
    docs = spark.createDataFrame(rows, DOCS)
    model = learn_languages(docs)
    assert max(map(len, seen)) <= 256 and len(set(seen)) > 60
    found = docs.select("lang", identify_language(F.col("text"), model)["lang"].alias("found")).collect()
    assert all(r["lang"] == r["found"] for r in found)


def test_columns_named_like_internal_ones_are_kept(spark):
    from auditlake.llm.mixing import mix_sources
    from auditlake.llm.sharding import shuffle_into_shards
    names = ["_part", "_nth", "_block", "_mix_source", "_mix_place", "_cut_source", "_key", "_print", "key", "print"]
    docs = spark.createDataFrame([(i, f"some words of text {i % 3}", "s", *[f"{c}{i}" for c in names]) for i in range(9)],
                                 ["doc_id", "text", "source", *names])
    for out in (shuffle_into_shards(docs, ["doc_id", "_part"], shards=2), mix_sources(docs), drop_near_duplicates(docs)):
        rows = out.select(docs.columns).collect()
        assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in names)
