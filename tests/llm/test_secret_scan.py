"""Secret scan on texts with invented credentials; none of them was ever in use."""

import random
import string

from deedflow.llm.secret_scan import document_secrets, find_secrets, identifier_dictionary, secrets_in

ALPHABET = string.ascii_letters + string.digits
SETTINGS = "def connect(host, port):\n    return Database(host, port, timeout=30)\n# settings of the billing service\n"


def kinds(text):
    return [(kind, text[a:b]) for kind, a, b, _ in secrets_in(text, b"")]


def test_known_forms():
    assert kinds('x PassWord" = "abcDEF123/+=_" y') == [("assign", 'PassWord" = "abcDEF123/+=_')]
    assert kinds("token = elevenchars secret:twelve-chars") == [("assign", "secret:twelve-chars")]
    # What a failing match has read is not searched again.
    assert kinds("token = secret = abcdefghijklmnop") == []
    assert kinds("é AKIA12345678901234 AKIA123 AKIAAKIA") == [("access", "AKIA12345678901234")]
    assert kinds("z0123456789abcdefA 0123456789abcde") == [("hex", "0123456789abcdef")]
    # The long s and the Kelvin sign are other letters, though they match s and k without regard to case.
    assert kinds("ſecret=abcdefghijklmnop toKen=abcdefghijklmnop") == []


def test_novel_strings_and_ordinary_ones():
    rng = random.Random(9)
    from deedflow.llm.secret_scan import COMMON

    primed = " ".join(COMMON).encode()
    hits = 0
    for i in range(200):
        value = "".join(rng.choices(ALPHABET, k=rng.choice([16, 20, 32])))
        lead = ["Authorization: Bearer ", "the password is ", "private_key -> ", "credentials for admin "][i % 4]
        hits += any(k == "novel" for k, *_ in secrets_in(SETTINGS + lead + value + "\n", primed))
    assert hits >= 180
    ordinary = ["release_2024_03_01", "customer_profile_2", "version2_configuration", "step2_password_reset", "backup_database_2023",
                "template_v2_default", "user_account_table_1", "default_value_0"]
    false = [w for w in ordinary if secrets_in(f"{SETTINGS}password {w}\n", primed)]
    assert len(false) <= 1, false


def test_only_the_first_string_after_a_word_counts():
    text = "password Xk29vQ71mZpL4t and later the parcel number Qw83nB61xYrT5u"
    assert kinds(text) == [("novel", "Xk29vQ71mZpL4t")]


def test_rows(spark, tmp_path):
    rows = [(1, "token = 0123456789abcdef", 0), (2, None, 0), (3, "", 0), (None, "AKIA00000000000000", 0), (1, "token = 0123456789abcdef", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets int")
    got = find_secrets(docs, identifier_dictionary(docs)).collect()
    assert sorted((r.doc_id or 0, [s.kind for s in r.secrets]) for r in got) == [
        (0, ["access"]), (1, ["assign", "hex"]), (1, ["assign", "hex"]), (2, []), (3, [])]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in document_secrets(spark, str(tmp_path)).collect()}
    assert found[1].spans == "assign:0:24,hex:8:24" and (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 0, 1)
    assert found[2].spans == "" and len(found[2].base_sha256) == 64
    assert find_secrets(docs.limit(0), b"").count() == 0
