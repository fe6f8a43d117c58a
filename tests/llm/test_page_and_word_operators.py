"""URL rules, filter orders and spelling variants against plain Python, on small made-up rows."""

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from strata.llm import audit, spelling, urls
from strata.llm.urls import UrlRule

RULES = [
    UrlRule("||net/"), UrlRule("||example.net/en/", "allow"), UrlRule("||example.com/de/"), UrlRule("||org/fr/", "allow"),
    UrlRule("^casino^"), UrlRule("^good-casino^", "allow"), UrlRule("bad"), UrlRule("/x*y^"), UrlRule("/login.php^"), UrlRule("||ample.org/a.b"),
]


def by_hand(url, rules):
    """(host, path, deciding pattern, verdict), every rule run on every URL."""
    if url is None or "://" not in url:
        host = path = rest = ""
    else:
        host, path, rest = re.match(r"([^/?#]*)([^?#]*)(.*)$", url.split("://", 1)[1], re.DOTALL).groups()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for r in rules:
        if r.site:
            site, slash, below = r.text.partition("/")
            ok = (host == site or host.endswith("." + site)) and path.startswith(slash + below)
        else:
            edge = r"(?:(?<![a-zA-Z0-9])|(?![a-zA-Z0-9]))"
            pattern = re.escape(r.text).replace(r"\*", ".*").replace(r"\^", edge)
            ok = re.search(pattern, host + path + rest, re.DOTALL | re.IGNORECASE) is not None
        if ok:
            fits.append((r.site, len(r.text), r.text, r.verdict))
    best = max(fits, default=(None, None, None, "allow"))
    return host, path, best[2] if best[0] else None, best[2], best[3]


def test_url_rules_found_by_their_rarest_word_against_all_rules(spark):
    rng = random.Random(4)
    hosts = ["a.net", "net", "Example.NET", "m.example.net", "xexample.net", "example.com", "www.example.com", "b.org", "ample.org", "casino.org", "good-casino.com", "a.net:80", ""]
    paths = ["", "/", "/en/1", "/EN/1", "/de/", "/de", "/fr/x?y=/en/", "?q=casino", "#casinos", "/x/zy", "/x1y2", "/login.php", "/loginxphp", "/a.b/c", "/aXb", "/a\nbad", "/Casino-win"]
    rows = [None, "", "net/en/", "://", "http:/a.net/", "x://a.net://example.net/en/"]
    rows += [rng.choice(["http://", "https://"]) + h + p for h in hosts for p in paths]
    rows += ["http://a.org/" + "word/" * 20_000 + "casino"] + ["http://a.net/"] * 30
    pages = spark.createDataFrame([(u, "input", 7) for u in rows], "url string, rule string, `page.no` int")
    got = urls.judged(pages, RULES)
    assert got.columns == ["url", "page.no", "host", "path", "rule", "pattern", "verdict"]
    assert Counter(tuple(r[c] for c in (0, 2, 3, 4, 5, 6)) for r in got.collect()) == Counter((u, *by_hand(u, RULES)) for u in rows)


def test_url_rules_on_nothing(spark):
    empty = spark.createDataFrame([], "url string")
    assert urls.judged(empty, RULES).count() == 0
    one = spark.createDataFrame([("http://a.net/",)], "url string")
    assert urls.judged(one, []).first()["verdict"] == "allow"


def test_every_rule_lies_under_a_word_that_it_needs():
    assert UrlRule("||example.net/en/").tokens() == {"example", "net", "en"}
    assert UrlRule("||example.net/en").tokens() == {"example", "net"}
    assert UrlRule("/x*y^").tokens() == set() and UrlRule("bad").tokens() == set()
    table = urls.rule_index([UrlRule("||example.net/en/")], {"example": 9, "net": 5, "en": 7})
    assert [e["token"] for slot in table for e in slot] == ["net"]


def failures_by_hand(rows):
    """Each row's failed filters, as letters."""
    failed = []
    for key, text, _ in rows:
        t = text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", t) if w]
        earlier = key is not None and any(k is not None and k < key and (s or "") == t for k, s, _ in rows)
        failed.append("".join(f for f, bad in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
            re.search(r"[#$%&*|]", t) is not None, earlier), strict=True) if bad))
    return failed


def test_filter_orders_against_running_each_of_them(spark):
    rng = random.Random(2)
    texts = [None, "", "a $", "A B c", "x " * 60, " ".join(f"w{i}" for i in range(60)), " ".join(f"W{i}" for i in range(60)), "é" * 9, " ".join(f"w{i}|" for i in range(70))]
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", None, ""])) for i in range(120)]
    rows += [(5, "a $", "a"), (5, "a $", "a"), (None, "a $", "b"), (None, "only here #", "b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, mask int")
    masks = audit.failure_masks(docs, audit.text_failures())
    good = F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False))
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit.order_effects(masks.withColumn("good", good), "ABCDE", ["good"]).collect()}
    failed = failures_by_hand(rows)
    want, shapley = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        docs_in = [(r[0], f) for r, f in zip(rows, failed, strict=True) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = docs_in
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                shapley[part, f] += len(gone)
                want[part, order, step] = (len(left), len(gone), sum(f in d[1] for d in docs_in) - len(gone), sum(d[1] == f for d in docs_in),
                                           sum(d[0] is not None and d[0] % 3 == 0 for d in gone))
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_filter_orders_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit.order_effects(audit.failure_masks(docs, audit.text_failures()), "ABCDE").count() == 0


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_hand(occurrences):
    n = {w: c for w, c in Counter(occurrences).items() if w is not None and len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit_apart(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return rows


def test_spelling_variants_against_all_pairs(spark, monkeypatch):
    # Small blocks of probes, and filters that let much through, which the vocabulary must then drop.
    monkeypatch.setattr(spelling, "PROBES", 700)
    monkeypatch.setattr(spelling, "BITS_PER_WORD", 3)
    rng = random.Random(6)
    occurrences = [None, None, "short", "rarely"] + ["ababab" * 20] * 30 + ["ababab" * 20 + "b"] * 5
    occurrences += ["kkkkkl"] * 30 + ["kkkkll"] * 6 + ["kkkkkk"] * 150
    for base, n in (("letters", 700), ("lettres", 6), ("aaaaaa", 150), ("strasse", 200), ("straße", 40), ("\U0001d4b3bcdefg", 90)):
        occurrences += [base] * n
        for _ in range(25):
            i, c = rng.randrange(len(base)), rng.choice("abelrstéß")
            word = rng.choice([base[:i] + base[i + 1:], base[:i] + c + base[i:], base[:i] + c + base[i + 1:]])
            occurrences += [word] * rng.choice([3, 5, 6, 20, 35])
    frame = spark.createDataFrame([(w,) for w in occurrences], "word string")
    got = spelling.variants(frame)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    want = variants_by_hand(occurrences)
    assert len(rows) == len(want) and set(rows) == want
    assert any(root != form for _, form, root, *_ in want if form), "a chain of forms"


def test_spelling_variants_of_nothing(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straße, ÀPROPOS x1letters_words short ZÜRICHER"), (2, None), (3, "")], "id int, text string")
    assert [tuple(r) for r in spelling.words(docs, "id").collect()] == [(1, "straße"), (1, "Àpropos"), (1, "letters"), (1, "zÜricher")]
