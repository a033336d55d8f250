import random
import re

from boardwalk.llm import secrets

# All credentials below are made up for these tests.


def test_forms_follow_the_patterns(spark):
    rng = random.Random(3)
    parts = ["password", "Token", "api_key", "APIKEY", ":", "=", '"', "'", " ", "  ", "AKIA", "ABCDEFGH12345678", "abcdef0123456789abcdef", "secret=x", "é", "passwd: abcdefghijkl", "\n", "ſecret=abcdefghijklmnop"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(400)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    for row in secrets.scan(docs).collect():
        text = texts[row.doc_id] or ""
        base = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        base += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        base += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        found = [(a, secrets.KINDS.index(k), b) for k, a, b in zip(row.kinds, row.starts, row.ends)]
        assert [x for x in found if x[1] < 3] == sorted(base)


def test_entropy_finds_random_strings_only():
    key = "q7Rz0LxV9bTn4Kd2Wm8YsHj5"
    assert secrets.find_secrets(f"héllo {key} end") == [(6, 3, 6 + len(key))]
    for harmless in ("internationalization-of-everything", "zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz1", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "3F2504E0-4F89-11D3-9A0C-0305E82C3301"):
        assert secrets.find_secrets(harmless) == []


def test_links_and_identifiers_are_no_secrets():
    for harmless in (
        "https://example.com/2021/05/how-to-build-a-wooden-house.html",
        "https://www.bbc.com/news/world-europe-56720589",
        "https://github.com/apache/spark/blob/master/sql/core/src/main/scala/org/apache/spark/sql/SparkSession.scala",
        "AbstractSingletonProxyFactoryBean",
        "page?id=3f2504e0-4f89-11d3-9a0c-0305e82c3301/Report-2021-Q3",
    ):
        assert secrets.find_secrets(harmless) == []


def test_random_strings_beside_other_secrets_are_told():
    token = "xK7_vQ2mZr9TbL4cWn8YhJ5sDf3Gp6RkXq1Vt0Bz-NwE"
    text = f"discord.com/api/webhooks/112233847561920374/{token} end"
    start = text.index(token)
    assert secrets.find_secrets(text) == [(25, 2, 43), (start, 3, start + len(token))]
    glued = "xK7vQ2mZr9Tb" + "0123abcd4567ef89" + "WnYhJ5sDf3Gp"
    assert {i for a, _, b in secrets.find_secrets(glued) for i in range(a, b)} == set(range(len(glued)))


def test_redaction_keeps_columns(spark):
    docs = spark.createDataFrame([(1, "a token=abcdefabcdefabcdef b", 28, "x"), (2, None, None, "y"), (3, "fine", 4, None)], "doc_id long, text string, n_chars long, kinds string")
    out = secrets.redact(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, "a [secret] b", 12, "x"), (2, None, None, "y"), (3, "fine", 4, None)]
