"""The corpus operators against brute-force versions, on small made-up texts with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from lakefolio.llm import (
    decontaminate, language, line_quality, near_duplicates, personal_data, quality_rank, secret_scan, subwords,
    url_filter, warc)
from lakefolio.llm.components import components

WORDS = "the of and river stone light paper garden winter music answer window silver north".split()
# texts are made up for the tests, the identifiers and keys in them included
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "a b c a b c"), (5, "a b c a b c"), (6, "x" * 100_000)]


def prose(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n)) + "."


def table(spark, rows, more=""):
    return spark.createDataFrame(rows, f"doc_id long, text string{more}")


def test_line_counts_match_direct_counts(spark):
    texts = [*ODD, (7, prose(1) + "\n" + prose(1)), (8, "home | news | about | more |\n" + prose(2)),
             (9, "home | news | about | more\n" * 30 + prose(3, 60))]
    found = {r.doc_id: r for r in line_quality.clean_lines(table(spark, texts)).collect()}
    for key, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i, t in enumerate(zip(w, w[1:], w[2:])) if triples[t] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = found[key]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
    assert not found[1].kept and found[8].kept and not found[9].kept
    assert found[8].clean_text == prose(2)


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("bad.com", "/en", "block"), ("ok.bad.com", "/en/", "allow"),
                                   ("tie.com", "/x/", "block")], "host string, path string, verdict string")
    urls = {"http://WWW.bad.com/english?q": "bad.com/en", "https://ok.bad.com/en/1": "ok.bad.com/en/",
            "http://notbad.com/en/": "com/", "http://a.com": None, "nothing": None, None: None, "": None,
            "http://tie.com/x/" + "y/" * 2000: "tie.com/x/", "x://y.org/#://com/": None}
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, *urls])], "page_id long, url string, verdict string")
    found = url_filter.url_verdicts(pages, rules).collect()
    assert len(found) == 2 * len(urls)
    assert {r.url: r.rule for r in found} == urls
    assert all(r.verdict == ("block" if r.rule in ("bad.com/en", "tie.com/x/") else "allow") for r in found)
    assert {r.verdict for r in url_filter.url_verdicts(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_subword_ids_equal_the_library():
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    own, library = subwords.Subwords(open(path, "rb").read()), SentencePieceProcessor(model_file=path)
    draw = random.Random(5)
    texts = ["", " " * 50, "x" * 3000, *("".join(draw.choices("aehtnsir  \n▁é日1.,'T", k=draw.randrange(40))) for _ in range(3000))]
    assert [i.tolist() for i in own.encode(texts)] == library.encode(texts)
    assert own.encode([None]) == [None] and own.decode(None) is None


def test_unigram_model_takes_the_best_path():
    model = proto.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.remove_extra_whitespaces = False
    kinds = proto.ModelProto.SentencePiece
    for piece, kind in [("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL),
                        *((f"<0x{b:02X}>", kinds.BYTE) for b in range(256))]:
        model.pieces.add(piece=piece, score=0, type=kind)
    draw = random.Random(3)
    for piece in ["▁", "a", "b", "c", "ab", "bc", "ca", "abc", "▁a", "▁ab", "cab", "bca", "aa"]:
        model.pieces.add(piece=piece, score=-draw.uniform(1, 9), type=kinds.NORMAL)
    content = model.SerializeToString()
    texts = ["".join(draw.choices("aabbccd ", k=draw.randrange(1, 12))).replace("  ", " ") for _ in range(300)]
    own, library = subwords.Subwords(content), SentencePieceProcessor(model_proto=content)
    for text, ids, expected in zip(texts, own.encode(texts), library.encode(texts)):
        # equally good paths may differ
        assert sum(own.scores[i] for i in ids) == pytest.approx(sum(own.scores[i] for i in expected), abs=1e-4)
        assert own.decode(ids) == text


def test_subwords_round_trip_in_spark(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    found = subwords.decode_texts(subwords.encode_texts(table(spark, ODD), path), path).collect()
    assert len(found) == len(ODD) and all(r.decoded == r.text and r.round_trip for r in found)


def test_quality_ranks_unseen_texts(spark):
    good, poor = [prose(i) for i in range(60)], [prose(i).upper().replace(" ", "!! ") for i in range(60)]
    docs = table(spark, list(enumerate([*good, *poor, None, ""])))
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3], "doc_id long, quality int")
    found = quality_rank.rank_quality(docs, quality_rank.learn_quality(docs, labels)).collect()
    assert np.mean([r.predicted == (r.doc_id < 60) for r in found if r.doc_id < 120 and r.doc_id % 3 == 0]) >= 0.95
    assert all(0 <= r.score <= 1 for r in found)
    flat = quality_rank.rank_quality(docs, quality_rank.learn_quality(docs, labels.limit(0)))
    assert {r.score for r in flat.collect()} == {0.5}


def test_every_labelled_row_is_compared(spark):
    rows = spark.range(3000).select(F.col("id").cast("string").alias("id"), (F.col("id") % 5 == 0).cast("int").alias("quality"),
                                    F.array(F.when(F.col("id") % 5 == 0, F.col("id")).otherwise(0).cast("double"),
                                            F.when(F.col("id") % 5 == 0, 0).otherwise(F.col("id")).cast("double")).alias("x"))
    pairs = quality_rank.pair_differences(rows, 600).collect()
    assert {abs(x) for p in pairs for x in p.difference} == set(map(float, range(3000)))
    assert all((p.difference[0] >= 0) == (p.better == 1) for p in pairs if p.difference[0])
    assert len(pairs) < 3000 * quality_rank.PARTNERS


def test_archives_give_back_every_record(spark, tmp_path):
    page = "<p>" + "é" * 700 + "</p>"
    rows = [(1, "http://a/1", page), (2, None, page), (3, "http://a/ 3\r\n", page), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", ""), (8, "u", "WARC/1.1\r\n\r\n" * 200)]
    pages = spark.createDataFrame(rows, "id long, url string, html string")
    warc.write_archives(warc.plan_revisits(pages, "id", "html"), f"{tmp_path}/streams", "id", "url", "html")
    assert warc.normalise_archives(spark, f"{tmp_path}/streams", f"{tmp_path}/archives") == len(rows)
    found = {int(r.record_id): r for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    for key, _, html in rows:
        content = (html or "").encode()
        assert (found[key].payload_bytes, found[key].payload_digest) == (len(content), hashlib.sha1(content).hexdigest())
        assert (found[key].record_type, found[key].refers_to) == (("revisit", "3") if key in (1, 2) else ("response", None))


def test_language_by_compression(spark):
    tongues = {"aa": "river stone light paper garden", "bb": "fluss stein licht papier garten", "cc": "río piedra luz papel jardín"}
    def text(code, seed):
        return " ".join(random.Random(seed).choices([a + b for a in tongues[code].split() for b in tongues[code].split()], k=30))
    rows = [(i, text(c, i), c) for i in range(60) for c in tongues]
    docs = table(spark, rows, ", lang string")
    model = language.learn_languages(docs.where("doc_id < 40"))
    found = language.identify_language(docs.where("doc_id >= 40"), model).collect()
    assert all(r.lang_pred == r.lang and r.accepted and 0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r for r in language.identify_language(table(spark, [*ODD, (8, "12 !?")]), model).collect()}
    assert all(odd[k].lang_pred == "und" and not odd[k].accepted for k in (1, 2, 3, 8))
    assert not model.predict("ok")[2] and not model.predict("xqz vbn wrt")[2]  # no language knows anything of them
    assert model.predict("lichtpapier")[::2] == ("bb", True)
    assert language.learn_languages(docs.limit(0)).predict("text") == ("und", 0.0, False)


@pytest.mark.parametrize("text, hidden", [
    ("write to jo dot doe (at) mail dot example dot com today", "jo dot doe (at) mail dot example dot com"),
    ("ｊo＠ｅxample．com!", "ｊo＠ｅxample．com"),
    ("ring plus one two three four five six seven eight nine zero now", "plus one two three four five six seven eight nine zero"),
    ("host one nine two dot one six eight dot one dot one", "one nine two dot one six eight dot one dot one"),
    ("ring +44 20 seven nine 4 six 0 9 five 8 now", "+44 20 seven nine 4 six 0 9 five 8"),
    ("ask jane at firma dot it, please", "jane at firma dot it"),
    ("ask jane at mail dot firma dot nl", "jane at mail dot firma dot nl"),
    ("we look at the dot and go", None),
    ("we look at the dot in one of 5 rooms", None),
])
def test_disguised_identifiers_keep_their_place(text, hidden):
    found = [text[start:end] for _, start, end, added in personal_data.find_identifiers(text) if added]
    assert found == ([hidden] if hidden else [])


def test_plain_patterns_equal_the_regular_expressions():
    draw = random.Random(2)
    def spans(pattern, text, ok=lambda m: True):
        return [m.span() for m in re.finditer(pattern, text, re.ASCII) if ok(m)]
    for _ in range(5000):
        text = "".join(draw.choices("1234567.@+- ab()%", k=draw.randrange(1, 40)))
        found = personal_data.plain_identifiers(text)
        assert [s[1:] for s in found if s[0] == "email"] == spans(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
        assert [s[1:] for s in found if s[0] == "ip"] == spans(
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: all(int(p) <= 255 for p in m[0].split(".")))
        text = "".join(draw.choices(["token", "=", ":", '"', " ", "AKIA", "A", "0", "abcdef01", "12", "g", "."], k=draw.randrange(1, 25)))
        found = secret_scan.find_secrets(text)
        assert [s[1:3] for s in found if s[0] == "hex"] == spans(r"[0-9a-f]+", text, lambda m: len(m[0]) >= 16)
        assert [s[1:3] for s in found if s[0] == "assign"] == spans(
            r"""token["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, lambda m: len(m[1]) >= 12)


def test_masking(spark):
    rows = [*ODD, (8, "mail a@b.com or 10.0.0.1")]
    found = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(spark, rows)).collect()}
    assert found == {**dict(ODD), 8: "mail <EMAIL> or <IP>"}


def test_ledger_scans_each_content_once(spark, tmp_path):
    ledger, key = f"{tmp_path}/ledger", "password=abcdefghijkl"
    first = table(spark, [*ODD, (8, key), (9, key)])
    found = {r.doc_id: len(r.secret_spans) for r in secret_scan.scan_versions(first, ledger).collect()}
    assert found[8] == found[9] == 1 and found[1] == 0
    scanned = spark.read.parquet(ledger).count()
    assert scanned == len({t or "" for _, t in ODD} | {key})
    secret_scan.scan_versions(table(spark, [(10, key), (11, "new")]), ledger).collect()
    assert spark.read.parquet(ledger).count() == scanned + 1


def test_tiling_equals_the_plain_search():
    def plain(a, b, least):
        a, b, covered = list(a), list(b), 0
        while True:
            best = (0, 0, 0)
            for i in range(len(a)):
                for j in range(len(b)):
                    k = 0
                    while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] >= 0:
                        k += 1
                    best = max(best, (k, -i, -j))
            n, i, j = best[0], -best[1], -best[2]
            if n < least:
                return covered
            covered += n
            a[i:i + n], b[j:j + n] = [-1] * n, [-2] * n
    draw = np.random.default_rng(4)
    for _ in range(300):
        a, b = draw.integers(4, size=draw.integers(1, 25)), draw.integers(4, size=draw.integers(1, 40))
        assert decontaminate.tile(a, b, 3) == plain(a, b, 3)


def test_reordered_benchmark_passages_are_found(spark):
    item = prose(1, 40)[:-1]
    w = item.split()
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "a b")], "item_id long, text string")
    docs = table(spark, [*ODD, (8, prose(2) + " " + " ".join(w[20:]) + " - " + " ".join(w[:20])), (9, prose(3) + " ".join(w[:10]))])
    for block_words in (1_000_000, 20):  # at once and in blocks
        found = decontaminate.mark_leaks(docs, benchmark, block_words=block_words).where(F.size("leaks") > 0).collect()
        assert [(r.doc_id, [(x.item, x.coverage) for x in r.leaks]) for r in found] == [(8, [(1, 1.0)])]
    assert decontaminate.drop_leaked(docs, benchmark.limit(0)).count() == len(ODD) + 2


def test_near_duplicate_groups_match_all_pairs(spark):
    def edited(seed, at):
        w = prose(seed, 120).split()
        for i in at:
            w[i] = "changed"
        return " ".join(w)
    rows = [*ODD, (20, prose(1)), (21, prose(1).upper()), *((30 + i, edited(2, [i * 3])) for i in range(30)),
            (70, edited(3, [])), (71, edited(3, [10, 40, 80])), (80, ""), (81, None)]
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(table(spark, rows)).collect()}
    assert found[21] == 20 and {found[30 + i] for i in range(30)} == {30}
    assert found[71] == 71 and found[70] == 70  # fifteen of some 130 runs differ on either side: below 0.8
    assert found[2] == found[3] == found[80] == 2 and found[1] == 1 and found[81] == 81
    assert near_duplicates.drop_near_duplicates(table(spark, rows)).where("doc_id >= 20").count() == 5


def test_every_copy_is_found_by_its_original(spark):
    draw, original = random.Random(4), [f"w{i}" for i in range(150)]
    copies = []
    for i in range(300):  # alike enough to the original only, not to each other
        copy = list(original)
        for k, at in enumerate(draw.sample(range(150), 3)):
            copy[at] = f"new{i}x{k}"
        copies.append(" ".join(copy))
    rows = [(0, " ".join(original)), *enumerate(copies, 1)]
    found = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    near = [near_duplicates.similarity(*map(near_duplicates.word_runs, (rows[0][1], c))) >= 0.8 for c in copies]
    assert all(near) and {r.group_id for r in found} == {0}


def test_copy_with_a_repeated_paragraph_is_found(spark):
    w = [f"w{i}" for i in range(500)]
    rows = [(1, " ".join(w)), (2, " ".join(w[:100] + w[100:150] * 30 + w[150:]))]
    assert {r.group_id for r in near_duplicates.near_duplicate_groups(table(spark, rows)).collect()} == {1}


def test_signatures_estimate_weighted_similarity():
    a = Counter({i: 1 + i % 4 for i in range(80)})
    b = Counter({i: 1 + i % 3 for i in range(10, 90)})
    exact = sum(1 / sum(max(a[k] / a[i], b[k] / b[i]) for k in a | b) for i in a if i in b)
    s = near_duplicates.signatures([np.array([k * 7919 + 1 for k in c.elements()], np.int64) for c in (a, b)], 20_000)
    assert abs((s[0] == s[1]).mean() - exact) < 0.02


def test_components_of_a_chain_and_a_star(spark, tmp_path):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long"), str(tmp_path)).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
