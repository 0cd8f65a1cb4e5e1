"""PII and secret detection using Spark regular expressions."""

import re
from functools import reduce
from itertools import chain
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanatlas.llm.rows import bind_once

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claudia Elena Elizabeth "
        "Emily Emma Fatima Gabriela Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda "
        "Lisa Lucía Margaret Maria María Marie Mary Monika Nancy Nicole Olivia Patricia Priya "
        "Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andrew Anthony Antonio Carlos Charles Christopher Daniel David Diego Francisco "
        "François George Hans Jacques James Javier John Jorge José Joseph Juan Klaus Luis Manuel "
        "Matthew Michael Miguel Mohammed Paul Pedro Peter Pierre Rahul Richard Robert Stefan "
        "Steven Thomas William Wolfgang"
    ).split(),
    ("cyrillic", "female"): (
        "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия"
    ).split(),
    ("cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей"
    ).split(),
    (
        "greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): (
        "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος"
    ).split(),
}
# Honorifics that precede a family name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Sr Sra Srta г-н г-жа κύριος κυρία".split()
# Family name suffixes marking gender or grammatical case. They are kept when the stem is replaced.
FAMILY_ENDINGS = "(?:ов|ев|ин)(?:а|у|ой|ым)?|ск(?:ий|ая)|ος|ου|ης|ας|sk[ia]|ová"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_GIVEN_NAME = rf"(?=\p{{Lu}})(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)})"
_STEM = r"\p{Lu}(?:'\p{Lu})?(?:\p{Ll}{1,30}+-?\p{Lu})?\p{Ll}{1,30}?"
_FAMILY_NAME = f"({_STEM})({FAMILY_ENDINGS}|)"
_SECRET_NAME = "(?:api|access|secret)[_-]?key|secret|token|passw(?:or)?d"
_SECRET_PREFIX = "AKIA|ASIA|AIza|gh[oprsu]_|sk-|[ps]k_live_|xox[abp]-"
_SECRET_VALUE = r"(?=[A-Za-z_+/.-]{0,64}+\d)[\w+/.-]{7,}\w"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"


class EntityPattern(NamedTuple):
    """A regex whose groups span the full match, with each group's entity kind (None to keep it)."""

    pattern: str
    kinds: tuple[str | None, ...]


# Patterns are listed in priority order. Every match must contain a given name, a title or a match
# for one of the _PREFILTER_PATTERNS.
ENTITY_PATTERNS = (
    EntityPattern(
        r"([\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){0,8})"
        r"(\.\p{L}{2,24})",
        ("email", None),
    ),
    EntityPattern(
        rf"((?i:{_SECRET_NAME})[\"']? ?[:=] ?[\"']?|Bearer )({_SECRET_VALUE})",
        (None, "secret"),
    ),
    EntityPattern(rf"({_SECRET_PREFIX})([\w-]{{16,}}+)", (None, "secret")),
    EntityPattern(
        r"([A-Z]{2})(\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?)", (None, "iban")
    ),
    EntityPattern(
        r"(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})", ("card",)
    ),
    EntityPattern(r"(\d{3}-\d{2}-\d{4})", ("national_id",)),
    EntityPattern(rf"(?<!\d\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\.\d)", ("ipv4",)),
    EntityPattern(
        rf"((?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}})",
        ("ipv6",),
    ),
    EntityPattern(
        r"(\+\d{1,3}[ .-]?|)(\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{3}[.-]\d{3}[.-]\d{4})",
        (None, "phone"),
    ),
    EntityPattern(r"(\+\d{1,3}[ .-]?)(\d(?:[ .-]?\d){6,11})", (None, "phone")),
    EntityPattern(
        f"({_GIVEN_NAME})( )(?!{_GIVEN_NAME}{_END}){_FAMILY_NAME}",
        ("given_name", None, "family_name", None),
    ),
    EntityPattern(f"({_GIVEN_NAME})", ("given_name",)),
    EntityPattern(
        rf"((?:{'|'.join(map(re.escape, TITLES))})\.? )(?!{_GIVEN_NAME}{_END}){_FAMILY_NAME}",
        (None, "family_name", None),
    ),
)
_STANDALONE_FAMILY_NAME = EntityPattern(_FAMILY_NAME, ("family_name", None))
_ANY_ENTITY_PATTERN = (
    f"{_START}(?:{'|'.join(entity.pattern for entity in ENTITY_PATTERNS)}){_END}"
)

# A fragment of every mention of each kind. Each starts with one of _PREFILTER_CHARS, for speed.
_PREFILTER_PATTERNS = {
    "email": r"@[\p{L}\p{N}-]++\.",
    "secret": (
        rf"[:=](?<=(?i:{_SECRET_NAME})[\"']? ?[:=]) ?[\"']?{_SECRET_VALUE}|Bearer |AIza"
        rf"|[A_-](?=[\w-]{{16}})(?<={_SECRET_PREFIX})"
    ),
    "iban": r"\d{2}(?: ?[A-Z0-9]{4}){3}",
    "card": r"\d{13}|\d{4}[ -]\d{4,6}[ -]\d{4}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "ipv4": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    "ipv6": f"(?::{_HEXTET}){{7}}|:{_HEXTET}::",
    "phone": r"\d\)[ .-]?\d{3,4}[ .-]?\d{3}|\d{3}[.-]\d{3}[.-]\d{4}|\+\d(?:[ .-]?\d){7}",
}
# Avoid character ranges, which Java would test sequentially at every position in the text.
_PREFILTER_CHARS = "[0123456789@:=+_AB-]"
# Scan to the next prefilter character, and only then look behind to try the prefilter patterns.
_ANY_PREFILTER_PATTERN = (
    f"{_PREFILTER_CHARS}(?<=(?={'|'.join(_PREFILTER_PATTERNS.values())}).)"
)


def may_contain_mention(content: Column) -> Column:
    """Return a cheap, non-null mention prefilter with no false negatives and few false positives."""
    names = [*chain(*GIVEN_NAMES.values()), *TITLES]
    capitalised = [name for name in names if name.isalpha() and name.istitle()]
    words = F.regexp_extract_all(content, F.lit(r"\p{Lu}\p{Ll}+"), 0)
    conditions = [
        content.rlike(_ANY_PREFILTER_PATTERN),
        F.arrays_overlap(words, F.lit(capitalised)),
        *(content.contains(name) for name in names if name not in capitalised),
    ]
    return content.isNotNull() & reduce(or_, conditions)


def build_mention_pattern(stems: Column) -> Column:
    """Build a regex matching any entity pattern or a standalone family name with a given stem."""
    stem_pattern = F.concat(
        F.lit(f"|{_START}(?:"), F.array_join(stems, "|"), F.lit(")")
    )
    name_pattern = F.concat(stem_pattern, F.lit(f"(?:{FAMILY_ENDINGS}|){_END}"))
    return F.concat(
        F.lit(_ANY_ENTITY_PATTERN),
        F.when(F.size(stems) > 0, name_pattern).otherwise(""),
    )


def find_mentions(content: Column) -> Column:
    """Return a text's ``mentions``, the ``gaps`` before them and its family name ``stems``.

    The result is null if there are no mentions. If a family name follows a given name or a title
    anywhere in the text, its standalone occurrences also count as mentions.
    """

    def expand_mentions(initial_mentions: Column) -> Column:
        parts = F.flatten(F.transform(F.array_distinct(initial_mentions), parts_of))
        stems = F.array_distinct(
            F.filter(parts, lambda part: part.kind == "family_name").surface
        )
        return F.when(
            F.size(initial_mentions) > 0, bind_once(stems, extract_with_stems)
        )

    def extract_with_stems(stems: Column) -> Column:
        pattern = build_mention_pattern(stems)
        return F.struct(
            F.regexp_extract_all(content, pattern, 0).alias("mentions"),
            F.transform(F.split(content, pattern), F.length).alias("gaps"),
            stems.alias("stems"),
        )

    return bind_once(
        F.regexp_extract_all(content, F.lit(_ANY_ENTITY_PATTERN), 0), expand_mentions
    )


def parts_of(mention: Column) -> Column:
    """Split a mention into parts, each with its entity ``kind`` and original ``surface`` form."""
    parts = F.when(F.lit(False), None)
    for pattern, kinds in (*ENTITY_PATTERNS, _STANDALONE_FAMILY_NAME):
        anchored_pattern = rf"^(?:{pattern})\z"
        fields = (
            F.struct(
                F.lit(kind).cast("string").alias("kind"),
                F.regexp_extract(mention, anchored_pattern, group).alias("surface"),
            )
            for group, kind in enumerate(kinds, start=1)
        )
        parts = parts.when(mention.rlike(anchored_pattern), F.array(*fields))
    return parts.otherwise(
        F.array(F.struct(F.lit("family_name").alias("kind"), mention.alias("surface")))
    )
