"""Secrets and personal data against plain regular expressions. All secrets, addresses and
numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from vetline.llm import secret_scan
from vetline.llm.pii import BASE_KINDS, find_spans, personal_data
from vetline.llm.secret_scan import BASE_RULES, mask_secrets, rarest, secret_spans, trigram_query
from vetline.llm.span_digest import digest_spans

KEY = "AKIA" + "ABCD1234" * 2
SECRETS = [
    None, "", "nothing here", "PassWord = 'hunter2000', token:abc", "password=token :abcdefg",
    f"api_key={KEY} and é {KEY}", "0123456789abcdef" * 2, "x" * 3000 + " secret: s3cr3t-value",
    "token=abcdef token=abcdef", "AKIA12 AKIAAKIA" + "A1" * 8, "ghp_" + "a1B2" * 9,
    "-----BEGIN RSA PRIVATE KEY-----",
]


def plain_secrets(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)
              if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_secrets_equal_plain_expressions(corpus):
    base = {r.kind for r in BASE_RULES}
    found = sorted(secret_spans(corpus(SECRETS)).collect())
    for row, text in zip(found, SECRETS, strict=True):
        assert [tuple(s) for s in row.spans if s.kind in base] == plain_secrets(text or "")
    assert [s.kind for s in found[10].spans] == ["forge"]
    assert [s.kind for s in found[11].spans] == ["keyblock"]
    assert secret_spans(corpus([])).count() == 0


def test_secrets_are_found_where_ids_are_null_or_repeat(spark):
    rows = [(None, SECRETS[3]), (1, SECRETS[6]), (1, "clean"), (1, SECRETS[3])]
    found = secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(len(r.spans) for r in found) == [0, 1, 1, 1]


def test_each_trigram_is_looked_for_once(corpus):
    postings = secret_scan.trigram_postings(corpus([None, "", "tok", "A Token"]), ["ken", "tok"])
    plan = postings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Contains(") == 2 and plan.count("lower(") == 1
    assert sorted(tuple(r) for r in postings.collect()) == [("ken", 3), ("tok", 2), ("tok", 3)]


def test_only_candidates_are_searched(spark):
    found = spark.createDataFrame([(None,), (["hex"],), (["hex", "chat"],)], "kinds array<string>")
    searched = found.select(secret_scan._is_candidate("chat")).collect()
    assert [r[0] for r in searched] == [False, False, True]


def test_masking_replaces_only_the_secrets(corpus):
    masked = {r.doc_id: r.text for r in mask_secrets(corpus(SECRETS), "#").collect()}
    assert masked[0] is None and masked[2] == "nothing here"
    assert masked[3] == "#', token:abc" and masked[5] == "# and é #" and masked[6] == "#"


def test_masking_removes_whole_private_keys(corpus):
    # Made up: no real keys.
    line, last = "MIIEabcdEFGH0123+/xy" * 3 + "Qw9z", "k3Y7abQ="
    body = "\n".join([line] * 5000 + [last])
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n"
    texts = [f"a\n{begin}\n{body}\n{end}\nb", f"a {begin} {line} {last} {end} b",
             f"a\n{begin}\n{headers}\n{line}\n{last}\n{end}\nb", f"a\n{begin}\n{body}\nThe end",
             f"a\n{begin}\n{headers}\n{line}\n{last}", f"a\n{begin}\\n{line}\\n{last}\\n{end}\\nb",
             f"{begin}\n{line}\n\nwell-known text\n{begin}\n{line}\n{end}", f"{begin} is a header."]
    masked = [r.text for r in sorted(mask_secrets(corpus(texts), "#").collect())]
    assert masked == ["a\n#\nb", "a # b", "a\n#\nb", "a\n#\nThe end", "a\n#", "a\n#\\nb",
                      "#\n\nwell-known text\n#", "# is a header."]


def test_texts_with_very_many_secrets(spark):
    # Made up: overlapping spans of two kinds, over several blocks of matches.
    text = "é " + " ".join(f"token={i:024x}." if i % 3 else f"{i:024x}" for i in range(20_000))
    rows = spark.createDataFrame([(1, text, "x", "y")],
                                 "doc_id long, text string, kinds string, spans string")
    spans = secret_spans(rows).first().spans
    assert [tuple(s) for s in spans] == plain_secrets(text)
    masked = mask_secrets(rows, "#").first()
    assert masked.text == "é " + " ".join(["#"] * 20_000) and masked[2:] == ("x", "y")


def test_trigram_queries():
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("ab(?:cd|xy)?") == []
    assert trigram_query("key_?s=[a-z]+END") == [
        [{"key", "eys", "ys="}, {"key", "ey_", "y_s", "_s="}], [{"end"}]]
    assert rarest([[frozenset({"tea", "eaz", "azx"})]], 1) == [[{"azx"}]]


def plain_personal_data(text):
    def digits(part):
        return re.sub("[^0-9]", "", part)

    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(number[::-1])) % 10 == 0

    found = [("email", m) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) < 256 for p in m[0].split("."))]
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(digits(m[0])) <= 15]
    return [(kind, m.start(), m.end()) for kind, m in found]


def test_personal_data_equals_plain_expressions():
    rng = random.Random(4)
    texts = ["", "mail a.b@c.de@f.gh", "4111 1111-1111 1111 é +49 (30) 1234567", "1.2.3.4.5.6.7.8"]
    texts += ["".join(rng.choices("01234567894444 ..--+@@ab\n()", k=rng.randint(1, 60)))
              for _ in range(20000)]
    for text in texts:
        assert [s for s in find_spans(text) if s[0] in BASE_KINDS] == plain_personal_data(text), text


def test_ibans_with_letters_are_found_whole():
    # Example numbers of no real accounts.
    for iban in ("GB82 WEST 1234 5698 7654 32", "NL91ABNA0417164300", "NO93 8601 1117 947",
                 "FR14 2004 1010 0505 0001 3M02 606", "de89-3704-0044-0532-0130-00",
                 "MT84 MALT 0110 0001 2345 MTLC AST0 01S"):
        for after in ("", ".", " and more", " 12 EUR"):
            text = f"IBAN: {iban}{after}"
            assert ("account", 6, 6 + len(iban)) in find_spans(text), text
    assert find_spans("IBAN: GB83 WEST 1234 5698 7654 32") == []  # a wrong checksum


def test_personal_data_rows_and_digest(corpus):
    texts = [None, "", "x@y.zz", "see https://me:pw1@host/a", "IBAN: DE12 3456 7890 1234", "clean"]
    found = {r.doc_id: r for r in digest_spans(personal_data(corpus(texts)), BASE_KINDS).collect()}
    assert [found[i].spans for i in range(6)] == [
        "", "", "email:0:6", "login:12:18", "account:6:25", ""]
    assert [found[i].n_email for i in range(6)] == [0, 0, 1, 0, 0, 0]
    assert found[0].base_sha256 == found[3].base_sha256 != found[2].base_sha256
    assert personal_data(corpus([])).count() == 0


def test_addresses_with_very_long_runs_of_zeros():
    text = "0" * 5000 + "1.1.1.1 and 0" + ".0" * 3
    assert [s for s in find_spans(text) if s[0] == "ip"] == [("ip", 0, 5007), ("ip", 5012, 5019)]
