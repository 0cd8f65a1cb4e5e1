"""Keyed, format-preserving pseudonymization of personal data using only built-in Spark functions.

An entity is a kind and a value normalized for case and formatting. Each entity has one surrogate
across the corpus, so all its mentions stay consistent. The surrogate is derived from an HMAC of
the entity, replacing each character with one of the same class: a digit for a digit, a Cyrillic
vowel for a Cyrillic vowel. A candidate that collides with a real value in the corpus or another
entity's surrogate is rejected and regenerated, so distinct entities stay distinct. Given names
are permuted among names of the same gender and script.

Only mentions are shuffled until the final join, and collision checks run on distinct entities.
Texts that the mention prefilter rules out are neither fully scanned nor shuffled.
"""

import hashlib
import hmac
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanatlas.functions.sql import literal, is_in, map_values
from loanatlas.llm.entities import (
    GIVEN_NAMES,
    find_mentions,
    may_contain_mention,
    build_mention_pattern,
    parts_of,
)
from loanatlas.llm.rows import document_key, text, join_document_results
from loanatlas.llm.steps import distilled
from loanatlas.operators.skew import skew_join
from loanatlas.scratch import materialize, materialize_with_metrics

# Per character class: the replacement characters, and the other characters in the class.
CHARACTER_CLASSES = (
    ("0123456789", ""),
    ("aeiou", "àáâãäåæèéêëìíîïòóôõöøùúûü"),
    ("bcdfghjklmnpqrstvwxyz", "çñß"),
    ("аеиоуя", "ёыэю"),
    ("бвгдзклмнпрстфхчш", "жйцщъь"),
    ("αεηιουω", "άέήίόύώ"),
    ("βγδζθκλμνξπρστφχ", "ςψ"),
)
# Replacement alphabets for all other letters, keyed by Unicode script name.
ALPHABETS = {
    "Arabic": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    "Armenian": "աբգդեզէթժիլխծկհձղճմյնշոչպջռսվտրցփքօֆ",
    "Cyrillic": "бвгдзклмнпрстфхчш",
    "Devanagari": "कखगघचछजझटठडढणतथदधनपफबभमयरलवशषसह",
    "Greek": "βγδζθκλμνξπρστφχ",
    "Han": "中华大天小山川平文方明木本林水永江海田石花金高",
    "Hangul": "가나다라마바사아자차카타파하",
    "Hebrew": "אבגדהוזחטיכלמנסעפצקרשת",
    "Hiragana": "あいうえおかきくけこさしすせそたちつてとなにぬねのはひふへほ",
    "Katakana": "アイウエオカキクケコサシスセソタチツテトナニヌネノハヒフヘホ",
    "Latin": "bcdfghjklmnpqrstvwxyz",
    "Thai": "กขคงจฉชซญดตถทธนบปผฝพฟภมยรลวศษสหอฮ",
}
HEXADECIMAL = "0123456789abcdef"
# Kinds whose spaces and dashes are only formatting, and kinds that are compared verbatim.
NUMERIC_KINDS = ("card", "iban", "national_id", "phone")
VERBATIM_KINDS = ("given_name", "ipv4", "secret")
# After this many collisions a surrogate grows by a character, as its value space may be exhausted.
PATIENCE = 6

_ENTITY_KEY_COLUMNS = ["kind", "value"]
_DOCUMENT_KEY_COLUMNS = ["doc", "version"]


def replace_personal_data(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Replace names, addresses, numbers and secrets in ``text`` with surrogates based on ``key``.

    Adds ``n_entities`` and ``entities``, which lists each replaced input span with its ``kind``,
    ``start`` and ``end`` (zero-based code point offsets, end exclusive) and ``surrogate``. See
    :mod:`loanatlas.llm.entities` for what is detected. Card numbers get a valid check digit.
    Letters keep their script if it is in :data:`ALPHABETS`, and otherwise fall back to Latin.

    Texts without mentions, including null and empty texts, are unchanged. Identical texts get
    identical results regardless of id. The key is exposed in Spark query plans, so protect event
    logs as you would the key.
    """
    if not key:
        raise ValueError("surrogates need a key")
    key = key.encode() if isinstance(key, str) else key
    is_candidate = may_contain_mention(text())
    candidate_docs = docs.filter(is_candidate)
    clean_docs = docs.filter(~is_candidate)

    def build_replacements() -> DataFrame:
        parts = materialize(_explode_mention_parts(candidate_docs))
        surrogates = _assign_surrogates(
            parts.filter("kind IS NOT NULL").select(*_ENTITY_KEY_COLUMNS).distinct(),
            key,
        )
        replaced = skew_join(
            parts.filter("kind IS NOT NULL"), surrogates, _ENTITY_KEY_COLUMNS, "inner"
        )
        formatted = replaced.withColumn(
            "surrogate", F.expr(_match_format("surface", "surrogate"))
        )
        unchanged = parts.filter("kind IS NULL").withColumn(
            "surrogate", F.col("surface")
        )
        return _group_by_document(formatted.unionByName(unchanged))

    # Avoid a broadcast join: replacements grow with the corpus and far exceed their size on disk.
    replacements = distilled(docs.sparkSession, build_replacements).hint("merge")
    default_columns = {
        "text": text(),
        "n_entities": F.lit(0).cast("long"),
        "entities": F.array(),
    }
    return join_document_results(
        candidate_docs, replacements, _build_result_struct
    ).union(clean_docs.withColumns(default_columns))


def _explode_mention_parts(docs: DataFrame) -> DataFrame:
    """Return one row per mention part. A document's first mention carries its family name stems."""
    normalized_value = (
        f"CASE WHEN {is_in('kind', VERBATIM_KINDS)} THEN surface"
        f" WHEN {is_in('kind', NUMERIC_KINDS)} THEN lower({_strip_separators('surface')}) ELSE lower(surface) END"
    )
    return (
        docs.select(
            *document_key(), F.explode(F.array(find_mentions(text()))).alias("found")
        )
        .selectExpr(
            *_DOCUMENT_KEY_COLUMNS,
            "posexplode(transform(found.mentions, (mention, at) -> struct(mention, "
            "found.gaps[at] AS gap, IF(at = 0, found.stems, NULL) AS stems))) AS (number, one)",
        )
        .select(
            "*", F.posexplode(parts_of(F.col("one.mention"))).alias("place", "part")
        )
        .selectExpr(
            *_DOCUMENT_KEY_COLUMNS,
            "number",
            "place",
            "part.*",
            "IF(place = 0, one.gap, 0) AS gap",
            "one.stems",
        )
        .withColumn("value", F.expr(normalized_value))
    )


def _assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each entity a unique ``surrogate``. Only given names may map to a real value."""
    pending, metrics = materialize_with_metrics(entities, rows="count(*)")
    reserved = pending.filter("kind != 'given_name'").selectExpr(
        "kind", "value AS surrogate"
    )
    assignments, num_pending = [], metrics["rows"]
    for attempt in count():
        seeded = pending.selectExpr(
            *_ENTITY_KEY_COLUMNS, f"explode(array({_hmac(key, attempt)})) AS seed"
        )
        candidates = seeded.selectExpr(
            *_ENTITY_KEY_COLUMNS,
            f"{_candidate_surrogate_expr(key, attempt)} AS surrogate",
        )
        accepted = (
            candidates.unionByName(reserved, allowMissingColumns=True)
            .groupBy("kind", "surrogate")
            .agg(
                F.min("value").alias("value"),
                F.bool_and(F.isnotnull("value")).alias("free"),
            )
        )
        accepted, metrics = materialize_with_metrics(
            accepted.filter("free").drop("free"), rows="count(*)"
        )
        assignments.append(accepted)
        if not (num_pending := num_pending - metrics["rows"]):
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        pending = materialize(pending.join(accepted, _ENTITY_KEY_COLUMNS, "left_anti"))


def _hmac(key: bytes, attempt: int) -> str:
    """Build SQL for the HMAC-SHA256 of the entity and the attempt number."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner, outer = (
        bytes(byte ^ pad for byte in padded_key).hex() for pad in (0x36, 0x5C)
    )
    message = f"binary(concat_ws(':', kind, '{attempt}', value))"
    return f"sha2(concat(X'{outer}', unhex(sha2(concat(X'{inner}', {message}), 256))), 256)"


def _candidate_surrogate_expr(key: bytes, attempt: int) -> str:
    extra_length = attempt // PATIENCE
    randomized = _randomize_alphanumerics(
        f"concat(repeat(left(value, 1), {extra_length}), value)"
    )
    first_octet = f"pmod(xxhash64(seed), {223 * 10**extra_length}) + 1"
    octets = (f"pmod(xxhash64(seed, {index}), 256)" for index in range(3))
    return f"""CASE kind
        WHEN 'given_name' THEN {map_values("value", _build_given_name_mapping(key))}
        WHEN 'ipv4' THEN concat_ws('.', {first_octet}, {", ".join(octets)})
        WHEN 'card' THEN {_append_luhn_digit(f"concat(left(value, 1), substr({randomized}, 3))")}
        ELSE {randomized} END"""


def _build_given_name_mapping(key: bytes) -> dict[str, str]:
    """Sort each pool of given names by HMAC and map each name to the next, wrapping around."""
    mapping = {}
    for pool in GIVEN_NAMES.values():
        sorted_names = sorted(
            pool, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        mapping |= zip(sorted_names, [*sorted_names[1:], sorted_names[0]])
    return mapping


def _randomize_alphanumerics(template: str) -> str:
    """Build SQL that randomizes each letter and digit within its class, preserving case."""
    class_cases = " ".join(
        f"WHEN contains({literal(alphabet + other_chars)}, lower(old)) THEN {literal(alphabet)}"
        for alphabet, other_chars in CHARACTER_CLASSES
    )
    script_cases = " ".join(
        f"WHEN old RLIKE r'\\p{{Is{script}}}' THEN {literal(letters)}"
        for script, letters in ALPHABETS.items()
    )
    choices = f"""CASE
        WHEN is_hex AND old != ':' THEN {literal(HEXADECIMAL)} {class_cases}
        WHEN old RLIKE r'\\p{{L}}' THEN CASE {script_cases} ELSE {literal(ALPHABETS["Latin"])} END
        WHEN old RLIKE r'\\p{{N}}' THEN {literal(CHARACTER_CLASSES[0][0])} ELSE old END"""
    sampled_char = (
        "substr(choices, int(pmod(xxhash64(seed, at), length(choices))) + 1, 1)"
    )
    replacement = (
        f"transform(array({choices}), choices -> {_match_case('old', sampled_char)})[0]"
    )
    is_hex = "kind IN ('secret', 'ipv6') AND value RLIKE '^[0-9A-Fa-f:]+$' AND value RLIKE '[^0-9]'"
    characters = f"transform(split({template}, ''), (old, at) -> {replacement})"
    return f"transform(array({is_hex}), is_hex -> array_join({characters}, ''))[0]"


def _append_luhn_digit(digits: str) -> str:
    """Build SQL that appends the Luhn check digit to ``digits``."""
    doubled = "IF(at % 2 = 0, 2 * int(digit) % 10 + int(digit) DIV 5, int(digit))"
    terms = f"transform(split(reverse(digits), ''), (digit, at) -> {doubled})"
    total = f"aggregate({terms}, 0L, (total, term) -> total + term)"
    return (
        f"transform(array({digits}), digits -> concat(digits, pmod(-{total}, 10)))[0]"
    )


def _match_format(surface: str, surrogate: str) -> str:
    """Build SQL that applies a mention's separators and capitalization to its surrogate."""

    def apply_format(significant_chars: str, index: str) -> str:
        extra_length = f"greatest(length({surrogate}) - length({significant_chars}), 0)"
        replacement = _match_case(
            "old", f"substr({surrogate}, {extra_length} + {index}, 1)"
        )
        character = f"IF(old RLIKE r'[\\p{{L}}\\p{{N}}]', {replacement}, old)"
        characters = f"transform(split({surface}, ''), (old, at) -> {character})"
        prefix = _match_case(
            f"left({surface}, 1)", f"left({surrogate}, {extra_length})"
        )
        return f"concat({prefix}, array_join({characters}, ''))"

    formatted_number = apply_format(
        _strip_separators(surface),
        f"length({_strip_separators(f'left({surface}, at + 1)')})",
    )
    return (
        f"CASE WHEN {is_in('kind', VERBATIM_KINDS)} THEN {surrogate}"
        f" WHEN {is_in('kind', NUMERIC_KINDS)} THEN {formatted_number} ELSE {apply_format(surface, 'at + 1')} END"
    )


def _strip_separators(number: str) -> str:
    return f"regexp_replace({number}, '[^0-9A-Z]', '')"


def _match_case(old: str, new: str) -> str:
    return f"IF({old} = lower({old}), {new}, upper({new}))"


def _group_by_document(parts: DataFrame) -> DataFrame:
    document_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy(
        "number", "place"
    )
    end = F.sum(F.col("gap") + F.length("surface")).over(document_window)
    entity = "struct(kind, end - length(surface) AS start, end, surrogate)"
    return (
        parts.distinct()
        .withColumn("end", end)
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "number")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(place, {entity} AS part))).part AS parts"
            ),
            F.max("stems").alias("stems"),
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            F.expr("sort_array(collect_list(struct(number, parts))).parts AS mentions"),
            F.max("stems").alias("stems"),
        )
    )


def _build_result_struct(found: Column) -> Column:
    gaps = F.split(text(), build_mention_pattern(found["stems"]))
    segments = F.zip_with(
        gaps,
        found["mentions"],
        lambda gap, parts: F.concat_ws("", gap, parts["surrogate"]),
    )
    entities = F.filter(
        F.flatten(found["mentions"]), lambda part: part["kind"].isNotNull()
    )
    entities = F.coalesce(entities, F.array())
    return F.struct(
        F.when(found.isNull(), text())
        .otherwise(F.array_join(segments, ""))
        .alias("text"),
        F.size(entities).cast("long").alias("n_entities"),
        entities.alias("entities"),
    )
