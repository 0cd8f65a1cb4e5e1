"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import hmac
import ipaddress
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanatlas.llm import surrogates
from loanatlas.llm.entities import (
    GIVEN_NAMES,
    ENTITY_PATTERNS,
    TITLES,
    find_mentions,
    may_contain_mention,
)
from loanatlas.llm.surrogates import replace_personal_data
from loanatlas.scratch import materialize
from tests.llm.corpus import (
    TextGenerator,
    assert_handles_empty_input,
    assert_preserves_columns,
    make_documents_df,
    with_conflicting_columns,
)
from tests.tables import explain_plan, collect_sorted, measure_shuffle_bytes

# Entity kind -> (input text, substring that must be replaced).
MENTIONS = {
    "email": ("<Ana.Ruiz7@mail.example.com>", "Ana.Ruiz7@mail.example"),
    "phone": ("+1 (938) 555-1226.", "(938) 555-1226"),
    "card": ("4111 1111 1111 1111!", "4111 1111 1111 1111"),
    "national_id": ("123-45-6789", "123-45-6789"),
    "iban": ("GB00 ABCD 1234 5678 9012 34", "00 ABCD 1234 5678 9012 34"),
    "secret": ('TOKEN = "xK3_mzP9-qrTs8"', "xK3_mzP9-qrTs8"),
    "ipv4": ("192.0.2.44,", "192.0.2.44"),
    "ipv6": ("2001:db8::ff00:42", "2001:db8::ff00:42"),
}
MAILBOXES = [
    "їжак",
    "ϊων",
    "łukasz",
    "արամ",
    "سليم",
    "רונית",
    "कमल",
    "张伟",
    "민수",
    "ゆみ",
    "ユミ",
    "สมชาย",
]
TEXTS = {
    **{kind: f"😀 see {snippet} now" for kind, (snippet, _) in MENTIONS.items()},
    "again": "938-555-1226 4111111111111111 ANA.RUIZ7@MAIL.EXAMPLE.COM",
    "people": "Lopez came. Maria Lopez met John Smith; Mrs. Lopez thanked John and Maria.",
    "cyrillic": "Иван Петров и Ольга Петрова",
    "greek": "Ελένη Παπαδάκου",
    "scripts": " ".join(f"{name}@{name}.example" for name in MAILBOXES),
    "clean": "Version 2.0 of 1.2.3.4.5 cost 1,999.50 in 2024-2025; token: none. A @ B at 10:30:15",
    "long": f"{TextGenerator(1).prose(50_000)} 192.0.2.44 " * 2,
}
SECRET_NAMES = (
    "apikey API_KEY access-key Secret_Key secret TOKEN passwd password".split()
)
SECRET_PREFIXES = (
    "AKIA ASIA AIza gho_ ghp_ ghr_ ghs_ ghu_ sk- pk_live_ sk_live_ xoxa- xoxb- xoxp-"
)
# One mention per entry, covering every format the patterns accept, mostly at minimum length.
SPELLINGS = [
    *(name for pool in GIVEN_NAMES.values() for name in pool),
    *(f"{title}{period} Xu" for title in TITLES for period in ("", ".")),
    *(f"{name}@{name}.example" for name in MAILBOXES),
    *(
        f"{name}{sep}abc/de.1"
        for name in SECRET_NAMES
        for sep in ("=", ": ", "':'", '" = "')
    ),
    *(prefix + "x" * 16 for prefix in SECRET_PREFIXES.split()),
    *("Jane O'Xu", "a@-.xy", "7@7.b.example", "Bearer abcdefg1", "XX00AAAABBBBCCCC"),
    *(
        "XX00 AAAA BBBB CCCC",
        "1234567890123",
        "1234 5678-9012 3456",
        "1234-567890 12345",
    ),
    *(
        "123-45-6789",
        "0.0.0.0",
        "255.255.255.255",
        "a:b:c:d:e:f:a:b",
        "a:b::c",
        "ABCD:abcd::f:f",
    ),
    *("(12)345678", "(1234) 5678-9012", "+1(12).345 678", "123.456-7890", "+12345678"),
    *("+1 2.3-4 5.6-7 8", "+123-4567890"),
]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def scripts(text):
    return {unicodedata.name(char).split()[0] for char in text if char.isalpha()}


@pytest.fixture(scope="module")
def result(spark):
    rows = [
        *enumerate(TEXTS.values()),
        (-1, None),
        (-2, ""),
        *[(None, "123-45-6789")] * 2,
    ]
    return replace_personal_data(
        with_conflicting_columns(make_documents_df(spark, rows)), "test key"
    )


@pytest.fixture(scope="module")
def replaced(result):
    return dict(zip(TEXTS, result.where("doc_id >= 0").orderBy("doc_id").collect()))


@pytest.mark.parametrize("kind", MENTIONS)
def test_replacement_preserves_format_and_surrounding_text(replaced, kind):
    value, [entity] = MENTIONS[kind][1], replaced[kind].entities
    assert (entity.kind, TEXTS[kind][entity.start : entity.end]) == (kind, value)
    assert (
        replaced[kind].text
        == TEXTS[kind].replace(value, entity.surrogate)
        != TEXTS[kind]
    )
    if kind.startswith("ip"):
        assert f"ipv{ipaddress.ip_address(entity.surrogate).version}" == kind
    else:
        assert shape(entity.surrogate) == shape(value)


def test_card_surrogate_preserves_network_and_passes_luhn_check(replaced):
    digits = [
        int(digit) for digit in replaced["card"].entities[0].surrogate.replace(" ", "")
    ]
    checksum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    assert (digits[0], checksum % 10) == (4, 0)


def test_surrogates_are_consistent_across_formats_and_documents(replaced):
    def normalize(entity):
        return re.sub(r"\W", "", entity.surrogate.lower())

    expected = [replaced[kind].entities[0] for kind in ("phone", "card", "email")]
    assert list(map(normalize, replaced["again"].entities)) == list(
        map(normalize, expected)
    )
    assert shape(replaced["again"].text) == shape(TEXTS["again"])
    address = replaced["ipv4"].entities[0].surrogate
    assert replaced["long"].text == TEXTS["long"].replace("192.0.2.44", address)


def test_name_surrogates_preserve_gender_and_stay_distinct(replaced):
    pattern = r"(\w+) came. (\w+) \1 met (\w+) (\w+); Mrs. \1 thanked \3 and \2."
    names = _, female_name, male_name, _ = re.fullmatch(
        pattern, replaced["people"].text
    ).groups()
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert len({*names, "Lopez", "Maria", "John", "Smith"}) == 8


def test_name_surrogates_preserve_script_and_gender_suffix(replaced):
    pattern = r"(\w+) (\w+)ов и (\w+) \2ова"
    male_name, stem, female_name = re.fullmatch(
        pattern, replaced["cyrillic"].text
    ).groups()
    assert (
        male_name in GIVEN_NAMES["cyrillic", "male"]
        and female_name in GIVEN_NAMES["cyrillic", "female"]
    )
    assert stem != "Петр" and scripts(stem) == {"CYRILLIC"}
    assert (
        scripts(replaced["greek"].text) == {"GREEK"}
        and replaced["greek"].n_entities == 2
    )


def test_email_surrogates_preserve_script(replaced):
    replacements = [entity.surrogate for entity in replaced["scripts"].entities]
    assert list(map(scripts, replacements)) == list(map(scripts, MAILBOXES))
    assert list(map(len, replacements)) == [2 * len(name) + 1 for name in MAILBOXES]
    assert not any(surrogate in TEXTS["scripts"] for surrogate in replacements)


def test_handles_clean_and_edge_case_rows_without_python_udfs(spark, result, replaced):
    assert (replaced["clean"].text, replaced["clean"].entities) == (TEXTS["clean"], [])
    surrogate = replaced["national_id"].entities[0].surrogate
    edge_cases_df = result.where("doc_id IS NULL OR doc_id < 0")
    assert collect_sorted(edge_cases_df, "doc_id", "text", "n_entities") == [
        (None, surrogate, 1),
        (None, surrogate, 1),
        (-2, "", 0),
        (-1, None, 0),
    ]
    assert not any(
        name in explain_plan(result) for name in ("Python", "InArrow", "InPandas")
    )
    assert_preserves_columns(result, ["entities"])
    assert_handles_empty_input(
        spark, lambda df: replace_personal_data(df, "test key"), result
    )


def test_mention_prefilter_has_no_false_negatives(spark):
    mentions_df = make_documents_df(spark, enumerate(SPELLINGS))
    assert (
        collect_sorted(mentions_df.where(find_mentions(F.col("text")).isNull())) == []
    )
    coverage_df = mentions_df.select(
        *(F.bool_or(F.col("text").rlike(spec.pattern)) for spec in ENTITY_PATTERNS)
    )
    assert all(coverage_df.first())

    rng, texts = random.Random(0), [*SPELLINGS]
    for mention in SPELLINGS * 100:
        prefix, inserted, suffix = rng.choices(["", "", *"aZ7 .-_:=@+()'éЖ中😀\n"], k=3)
        pos = rng.randrange(len(mention) + 1)
        texts.append(
            prefix
            + mention[:pos]
            + inserted
            + mention[pos + rng.randrange(2) :]
            + suffix
        )
    skipped_df = make_documents_df(spark, enumerate(texts)).where(
        ~may_contain_mention(F.col("text"))
    )
    assert (
        collect_sorted(skipped_df.where(find_mentions(F.col("text")).isNotNull())) == []
    )


def test_texts_without_candidate_mentions_are_not_shuffled(spark):
    clean_texts = [
        f"{TEXTS['clean']} {TextGenerator(seed).prose(1_000)}" for seed in range(50)
    ]
    docs_df = materialize(
        make_documents_df(spark, enumerate([*clean_texts, TEXTS["email"]]))
    )
    assert (
        0
        < measure_shuffle_bytes(replace_personal_data(docs_df, "test key"))
        < len(clean_texts[0])
    )


def test_emits_one_row_per_input_row_regardless_of_id_and_text(spark):
    clean_texts = [None, "", "plain", "Dr who, token: none"]
    ids = (None, None, 1, 1, 2)
    rows = [(doc_id, text) for doc_id in ids for text in (*clean_texts, "123-45-6789")]
    result = replace_personal_data(make_documents_df(spark, rows), "test key")
    actual = collect_sorted(result, "doc_id", "text", "n_entities", "size(entities)")
    [surrogate] = {text for _, text, count, _ in actual if count} - {"123-45-6789"}
    expected = [(doc_id, text, 0, 0) for doc_id in ids for text in clean_texts]
    assert Counter(actual) == Counter(
        expected + [(doc_id, surrogate, 1, 1) for doc_id in ids]
    )


def test_null_type_text_column_is_cast_to_string(spark):
    result = replace_personal_data(
        spark.sql("SELECT 1 AS doc_id, NULL AS text"), "test key"
    )
    assert (dict(result.dtypes)["text"], collect_sorted(result)) == (
        "string",
        [(1, None, 0, [])],
    )


def test_surrogates_avoid_collisions_when_value_space_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "PATIENCE", 1)
    originals = [f"{user}@{domain}.org" for user in "aeiou" for domain in "aeio"]
    result = replace_personal_data(
        make_documents_df(spark, enumerate(originals * 2)), "test key"
    )
    replacements = [text for _, text in collect_sorted(result, "doc_id", "text")]
    assert (
        replacements[:20] == replacements[20:]
        and len({*replacements, *originals}) == 40
    )


def test_surrogates_depend_on_key_not_data_layout(spark, replaced):
    docs_df = make_documents_df(spark, [(7, TEXTS["email"])])
    same_key_text, other_key_text = (
        replace_personal_data(docs_df, key).first().text
        for key in ("test key", "another")
    )
    assert same_key_text == replaced["email"].text != other_key_text


@pytest.mark.parametrize("key", [b"short", b"long" * 20])
def test_seed_matches_stdlib_hmac(spark, key):
    entity_df = spark.sql("SELECT 'email' AS kind, 'é' AS value")
    seed = entity_df.selectExpr(surrogates._hmac(key, 2)).first()[0]
    assert seed == hmac.digest(key, "email:2:é".encode(), "sha256").hex()
