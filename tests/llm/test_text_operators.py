"""Operators on single texts, against the libraries and plain Python.

All texts are made up for the tests, secrets included."""

import base64
import json
import os
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.llm import licences, pieces, quality, rules, secrets, tokens
from strata.llm.frames import WORD

TEXT = "doc_id long, text string, lang string, words string, `row` int"


def documents(spark, texts):
    """Rows with a language and two columns named like an operator's own."""
    return spark.createDataFrame([(i, t, "en", "w", 1) for i, t in enumerate(texts)], TEXT)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    made = ["".join(rng.choices("ab  \n\t.éß▁ etaon☃漢字😀\x00　ﬁ", k=rng.randint(1, 60))) for _ in range(300)]
    return made + ["", " ", "\n", "a" * 3000, " " * 3000, "ab c " * 4000, "x<|endoftext|> y <|endoftext|>", "▁", "word"]


def vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def test_piece_ids_and_texts_are_the_librarys(spark, odd_texts):
    import sentencepiece

    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    coder = pieces.load_coder(model)
    assert [ids.tolist() for ids in coder.encode(odd_texts)] == library.encode(odd_texts)
    for ids in library.encode(odd_texts) + [[89, 156, 32, 243, 172], [0, 5, 300], []]:
        assert coder.decode(pieces.np.array(ids, dtype=int)) == library.decode(ids)
    rows = documents(spark, [None, "a b"]).select(pieces.encoded(model).alias("ids")).select("ids", pieces.decoded(model, F.col("ids"))).collect()
    assert [tuple(r) for r in rows] == [([], ""), (library.encode("a b"), "a b")]


def test_token_counts_are_the_librarys_in_any_chunks(spark, odd_texts):
    from tokenizers import Tokenizer

    definition = vocabulary("byte_bpe_50k.json")
    library, own = Tokenizer.from_buffer(definition), tokens.load_tokenizer(definition)
    for text in odd_texts:
        n = len(library.encode(text, add_special_tokens=False))
        assert len(own.encode(text)) == tokens.count_long(own, text, 17, 3) == tokens.count_long(own, text, 400, 20) == n
    assert [r[0] for r in documents(spark, [None, "", "one two"]).select(tokens.token_counts(definition)).collect()] == [0, 0, 2]


def der(tag, *parts):
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + length + body


def test_secrets_are_confirmed_by_their_structure():
    key = der(0x30, der(2, b"\0"), *[der(2, bytes([0xAB] * 20)) for _ in range(8)])
    b64 = base64.b64encode(key).decode()
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'someone'})}.c2ln"
    kinds = lambda text: [k for k, _, _ in secrets.find_secrets(text)]
    assert kinds(f"see {b64} here") == ["der"] and kinds(f"see {key.hex().upper()}") == ["der"]
    assert kinds(f"see {b64[:-8]} here") == []
    assert kinds(f"-----BEGIN RSA PRIVATE KEY-----\n{b64}\n-----END RSA PRIVATE KEY-----") == ["pem", "der"]
    assert kinds(token) == ["jwt"] and kinds(token.replace(".", "x.", 1)) == []
    assert secrets.find_secrets("é Password = 'abcdefgh' AKIAABCDEFGHIJKL token: short") == [("assign", 2, 22), ("access", 24, 40)]


def openssh(rng, keys=1):
    """A made-up OpenSSH key: its lengths are right, its contents random."""
    field = lambda data: len(data).to_bytes(4, "big") + data
    public = b"".join(field(rng.randbytes(51)) for _ in range(keys))
    return b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + keys.to_bytes(4, "big") + public + field(rng.randbytes(136))


def test_every_kind_of_key_is_parsed():
    # All keys are made up for the test: the structure is right, the numbers are random.
    rng = random.Random(9)
    numbers = lambda n: [der(2, rng.randbytes(40)) for _ in range(n)]
    scheme = lambda oid: der(0x30, der(6, bytes.fromhex(oid)), der(0x30, der(4, rng.randbytes(8))))
    rsa, dsa = der(0x30, der(2, b"\0"), *numbers(8)), der(0x30, der(2, b"\0"), *numbers(5))
    keys = {
        "rsa": rsa, "dsa": dsa, "curve": der(0x30, der(2, b"\1"), der(4, rng.randbytes(32))),
        "wrapped": der(0x30, der(2, b"\0"), scheme("2a864886f70d010101"), der(4, rsa)),
        "encrypted": der(0x30, scheme("2a864886f70d01050d"), der(4, rng.randbytes(200))),
        "openssh": openssh(rng), "two openssh keys": openssh(rng, 2)}
    for name, key in keys.items():
        assert secrets.is_private_key(key), name
        assert not secrets.is_private_key(key + b"x") and not secrets.is_private_key(key[:-1]), name
        b64 = base64.b64encode(key).decode()
        assert "der" in [k for k, *_ in secrets.find_secrets(f"key: {b64} end")], name
        assert secrets.find_secrets(f"-----BEGIN PRIVATE KEY-----\n{b64}\n-----END PRIVATE KEY-----")[0][0] == "pem", name
    for junk in (b"openssh-key-v1\0" + rng.randbytes(200), b"openssh-key-v1\0", der(0x30, *numbers(3)), der(0x30, scheme("2a864886f70d010101"), der(4, b"x" * 50))):
        assert not secrets.is_private_key(junk)
    armour = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{}\n\n{}\n-----END RSA PRIVATE KEY-----"
    iv, body = rng.randbytes(16).hex().upper(), base64.b64encode(rng.randbytes(608)).decode()
    assert [k for k, *_ in secrets.find_secrets(armour.format(iv, body))] == ["pem"]
    assert [k for k, *_ in secrets.find_secrets(json.dumps(armour.format(iv, body)))] == ["pem"]
    assert secrets.find_secrets(armour.format(iv, body[:-8])) == []


def base_spans_by_hand(text):
    """Labelled secrets, access keys and hexadecimal runs, read character by character."""
    found = []
    def run(at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end
    digits, upper, lower = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    at = 0
    while at < len(text):
        end = None
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if all(c.lower() == d and c.isascii() for c, d in zip(text[at:at + len(name)], name)) and len(text[at:]) >= len(name):
                i = at + len(name)
                i += text[i:i + 1] in ("'", '"')
                i = run(i, " ")
                if text[i:i + 1] in (":", "="):
                    i = run(i + 1, " ")
                    i += text[i:i + 1] in ("'", '"')
                    stop = run(i, digits + upper + lower + "+/_.=-")
                    if stop > i:
                        end = stop
                        if stop - i >= 8:
                            found.append(("assign", at, stop))
                        break
        at = end or at + 1
    for kind, begin, allowed, least in (("access", "AKIA", upper + digits, 16), ("hex", "", digits + "abcdef", 32)):
        at = 0
        while at < len(text):
            stop = run(at + len(begin), allowed) if text.startswith(begin, at) else at
            if stop > at + len(begin):
                if stop - at >= least:
                    found.append((kind, at, stop))
                at = stop
            else:
                at += 1
    return sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_base_spans_against_reading_by_characters():
    # The texts are made up for the test from parts of secrets.
    rng = random.Random(11)
    parts = ["password", "Secret", "TOKEN", "api_key", "apikey", "passwd", "tokentoken", ":", "=", " = ", "'", '"', " ", "\n", "abcdefgh", "x1/_.=-", "AKIA", "AKIAABCDEFGHIJKL",
             "0123456789abcdef", "AB12", "é", "ſecret=abcdefgh1", "toKen=abcdefgh1"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert [s for s in secrets.find_secrets(text) if s[0] in ("assign", "access", "hex")] == base_spans_by_hand(text), text


def test_very_long_words_have_the_librarys_pieces():
    import sentencepiece

    model = vocabulary("piece_bpe_32k.model")
    library, coder, rng = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.load_coder(model), random.Random(5)
    known = ["international", "responsibilities", "under", "the", "é", "中", "\U0001f600", "=", "12"]
    words = ["a" * 9000, "ab" * 5000, "=" * 7001, "".join(rng.choices(known, k=2000)), "".join(rng.choices("etaoinshrdlu", k=20_000))]
    texts = [f"one {w} two  {w[:2001]}" for w in words]
    assert [ids.tolist() for ids in coder.encode(texts)] == library.encode(texts)


def test_keys_are_found_in_any_wrapping():
    # The keys are made up for the test: their numbers are random bytes.
    rng = random.Random(7)
    key = der(0x30, der(2, b"\0"), *[der(2, rng.randbytes(60)) for _ in range(8)])
    encode = lambda data: base64.b64encode(data).decode()
    wrap = lambda text, by="\n", width=64: by.join(text[i:i + width] for i in range(0, len(text), width))
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{wrap(encode(key))}\n-----END RSA PRIVATE KEY-----\n"
    ssh = encode(openssh(rng))
    found = lambda text: [(k, text[a:b]) for k, a, b in secrets.find_secrets(text) if k in ("pem", "der")]
    escaped = json.dumps({"type": "service_account", "private_key": pem})
    assert found(escaped) == [("pem", json.dumps(pem.strip())[1:-1]), ("der", wrap(encode(key), "\\n"))]
    for candidate in (encode(pem.encode()), wrap(encode(pem.encode()), "\n  ", 76), ssh, wrap(ssh), wrap(encode(key)), wrap(encode(key), "\r\n", 76),
                      encode(encode(key).encode()), encode(encode(pem.encode()).encode()), encode(escaped.encode())):
        assert found(f"data: {candidate}\nAnother line of text") == [("der", candidate)]
    for clean in (rng.randbytes(600), b"plain words " * 30, key[:-9]):
        assert found(f"data: {encode(clean)}\n{wrap(encode(clean))}\n") == []
    assert found(f"{wrap(encode(key))}\n\n{wrap(encode(key))}\n") == [("der", wrap(encode(key)))] * 2


def test_masking_leaves_clean_texts_alone(spark):
    docs = documents(spark, [None, "", "plain", "a token=abcdefgh1 b AKIAABCDEFGHIJKL c", "secret: AKIAABCDEFGHIJKL"])
    out = secrets.masked(docs)
    assert out.columns == docs.columns
    assert [r["text"] for r in out.collect()] == [None, "", "plain", "a [secret] b [secret] c", "[secret]"]


def test_licences_match_in_any_layout(spark):
    mit = "Copyright (c) 2020 Some One\n\n" + licences.KNOWN["MIT"][0].upper().replace(" ", "\n  ")
    rows = licences.find_licences(documents(spark, [None, "", mit, "A story.\nReleased under the MIT Licence", "MIT is a school."])).collect()
    assert {r["doc_id"]: (r["licence"], r["notices"]) for r in rows} == {2: ("MIT", []), 3: (None, ["MIT"])}


def test_licences_ignore_copyright_lines_and_spelling(spark):
    isc = licences.KNOWN["ISC"][0]
    texts = [
        f"© 2019-2021 Some One\r\nAll rights reserved.\r\n{isc}\r\n",
        isc.replace("THE SOFTWARE", "THE\n\n*software*"),
        licences.KNOWN["MIT"][0].replace("sublicense", "sub\nlicence"),
        f"{isc}\nAnd something else.",
        "Copyright 2020 Some One\n\n...",
    ]
    rows = licences.find_licences(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["licence"] for r in rows} == {0: "ISC", 1: "ISC", 2: "MIT"}


def test_licences_known_by_whole_files_headings_and_notices(spark):
    apache, gpl, mit, bsd = licences.published("Apache-2.0"), licences.published("GPL-2.0"), licences.KNOWN["MIT"][0], licences.KNOWN["BSD-3-Clause"][0]
    texts = {
        "Apache-2.0": [apache, apache[:apache.index("APPENDIX")], apache.replace("[yyyy] [name of copyright owner]", "2020 Some One")],
        "GPL-2.0": [gpl, gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA")],
        "MIT": [f"The MIT License (MIT)\n\nCopyright (c) 2020 Some One\n\n{mit}"],
        "BSD-3-Clause": [f"BSD 3-Clause License\n\n{bsd}", bsd.replace("the copyright holder nor", "Some One Inc. nor")],
    } | {name: [licences.published(name)] for name in ("GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0")}
    expected = [(name, text) for name, listed in texts.items() for text in listed]
    rows = licences.find_licences(documents(spark, [text for _, text in expected])).collect()
    assert {r["doc_id"]: r["licence"] for r in rows} == {i: name for i, (name, _) in enumerate(expected)}
    notices = [
        '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.\nx = 1',
        " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.",
        "A program under a licence of its own.",
    ]
    rows = licences.find_licences(documents(spark, notices)).collect()
    assert {r["doc_id"]: (r["licence"], r["notices"]) for r in rows} == {0: (None, ["Apache-2.0"]), 1: (None, ["GPL-3.0"])}


def test_rule_counts_against_plain_python(spark, odd_texts):
    texts = [None, "a b c a b c", "a a a a", "x\nx\n \n \ny", "# $ a*"] + odd_texts
    got = {r["doc_id"]: r for r in rules.judged(documents(spark, texts), spark.createDataFrame([], "doc_id long")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert tuple(got[i])[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                                     len(covered), failed, not failed)


def test_binomial_tail_is_exact(spark):
    from math import comb

    cases = [(float(k), float(n)) for n in (10, 400, 1000) for k in (0, 1, 5, 15) if k < 0.02 * n]
    rows = spark.createDataFrame(cases, "k double, n double").select(rules.binomial_tail(F.col("k"), F.col("n"), 0.02)).collect()
    for (k, n), row in zip(cases, rows, strict=True):
        assert row[0] == pytest.approx(sum(comb(int(n), i) * 0.02**i * 0.98 ** (n - i) for i in range(int(k) + 1)), rel=1e-9)


def test_levels_keep_their_promise(spark):
    # 2000 good documents each: one stratum never rejected, one with 5% rejected from level 7 on, one too small.
    rows = [("a", 21)] * 2000 + [("b", 7)] * 100 + [("b", 21)] * 1900 + [("c", 21)] * 20
    found = rules.certified_levels(spark.createDataFrame(rows, "stratum string, level int")).collect()
    assert {r["stratum"]: r["allowed"] for r in found} == {"a": 20, "b": 6, "c": 0}


def test_quality_model_tells_junk_on_unseen_texts(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    good = [" ".join(word() for _ in range(40)) for _ in range(150)]
    junk = [" ".join(word() + "***" for _ in range(40)) for _ in range(75)] + [" ".join(word().upper() + "!!" for _ in range(40)) for _ in range(75)]
    rows = [(t, 1) for t in good] + [(t, 0) for t in junk]
    rng.shuffle(rows)
    model = quality.fit_rules(spark.createDataFrame(rows[:200] + [(None, 1), ("x", None)], "text string, label int"))
    assert 0 < len(model.rules) < 60
    unseen = spark.createDataFrame(rows[200:], "text string, label int").select("label", model.score().alias("score")).collect()
    assert sum((r["score"] >= 0.5) == bool(r["label"]) for r in unseen) >= 0.97 * len(unseen)
    edge = documents(spark, [None, "", " "]).select(model.score().alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in edge)
    assert quality.fit_rules(spark.createDataFrame([], "text string, label int")).rules == ()
