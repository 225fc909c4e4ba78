"""Detect PII with built-in regular expressions, and canonicalize mentions for entity resolution."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima "
        "Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary "
        "Monika Nancy Olivia Patricia Priya Sabine Sandra Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel David Edward Francisco François George "
        "Henry Jacques James Javier John Jorge José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel "
        "Mohammed Nicolas Pablo Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Δημήτρης Ιωάννης Κώστας Νίκος Παναγιώτης".split(),
}
# Honorifics, grouped by the gender they imply.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra госпожа κυρία".split(),
    "male": "Herr Monsieur Mr Señor Sir Sr господин κύριος".split(),
    "unknown": "Dr Prof".split(),
}
# Street name suffixes.
_STREET_TYPES = (
    r"Avenue Ave\. Boulevard Blvd\. Drive Lane Road Rd\. Street St\.".split()
)
# Entity kinds for the parts of a person's name.
NAME_KINDS = ("listed_name", "female_name", "male_name", "surname")


def _regex_alternation(*groups: list[str]) -> str:
    return "(?:" + "|".join(pattern for group in groups for pattern in group) + ")"


_TITLE = _regex_alternation(*TITLES.values()) + r"\.?"
_NAME = r"(?:O'|Mc|Mac)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"[\dA-Fa-f]"
_IPV6_GROUP = rf"{_HEX}{{1,4}}+"
# Regex for each entity kind. If two match at the same position, the one listed first takes precedence.
_PATTERNS = {
    "email": r"[\p{L}\d][\p{L}\d._%+-]{0,255}+@[\p{L}\d-]++(?:\.[\p{L}\d-]++){0,8}\.\p{L}{2,}",
    "mac": rf"(?<!\b{_HEX}{{2}}[:-]){_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})(?![:-]{_HEX}{{2}}\b)",
    "ipv6": (
        rf"(?={_HEX}{{0,3}}\d)(?!(?:{_HEX}{{0,4}}+:){{8}}{_HEX})[23Ff]{_HEX}{{3}}"
        rf"(?:(?::{_IPV6_GROUP}){{7}}|(?::{_IPV6_GROUP}){{0,5}}:(?::{_IPV6_GROUP}){{1,6}})"
    ),
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{8,15}|\+\d{1,3}(?=(?:[ .()-]{0,2}\d){7})(?:[ .-]\(?\d{1,8}\)?){1,5}"
    ),
    "street": rf"(?<!\d[.,:])[1-9]\d{{0,4}}(?: {_NAME}){{1,3}}? {_regex_alternation(_STREET_TYPES)}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "person": rf"(?:{_TITLE}|{_regex_alternation(*GIVEN_NAMES.values())})(?: {_NAME}){{1,2}}",
}
# A cheap lookahead on the first characters avoids running the full patterns on most words.
_KINDS_BY_LOOKAHEAD = {
    r"[\p{L}\d]": ["email"],
    rf"{_HEX}{{2,4}}+[:-]": ["mac", "ipv6"],
    r"[\d+(]": ["ip", "card", "ssn", "phone", "street"],
    r"[^\d\x00-@\[-\x7F]\p{L}*+(?:\d|\.? \p{Lu})": ["iban", "person"],
}
_BRANCHES = [
    f"(?={lookahead}){_regex_alternation([_PATTERNS[kind] for kind in kinds])}"
    for lookahead, kinds in _KINDS_BY_LOOKAHEAD.items()
]
MENTION_PATTERN = rf"(?<![\p{{L}}\d]){_regex_alternation(_BRANCHES)}(?![\p{{L}}\d])"
_CAPITALIZED = rf"(?<![\p{{L}}\d]){_NAME}(?![\p{{L}}\d])"

# The street suffix, which is not identifying and is preserved.
STREET_TYPE_PATTERN = r" \S+$"
# The country calling code of a phone number, which is not identifying and is preserved.
CALLING_CODE_PATTERN = r"^(?:\+\d{1,3}(?=\D)|\+[17]|\+\d\d)"
# Pairs of (feminine, masculine) surname endings.
SURNAME_ENDINGS = (
    ("ова", "ов"),
    ("ева", "ев"),
    ("ина", "ин"),
    ("ская", "ский"),
    ("ου", "ος"),
)


def split_mentions(text: Column) -> Column:
    """Split `text` into an array of segments, each with a `surface` form, the text `before` it, `kind` and `gender`.

    Each word of a person's name is a separate segment, so that "Ms. Doe" and "Jane Doe" share a surname. The
    last segment holds the trailing text, with an empty surface and a null kind.
    """

    def build_segments(prefix: Column, mention: Column) -> Column:
        matches = (
            when(mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in _PATTERNS.items()
        )
        kind = coalesce(*matches)
        words = split(mention, " ")

        def build_name_segment(word: Column, index: Column) -> Column:
            name_kind = _classify_name_part(
                word, index == size(words) - 1, _infer_gender(mention)
            )
            return _make_segment(
                when(index == 0, prefix).otherwise(" "),
                word,
                name_kind,
                _infer_gender(mention),
            )

        segment = _make_segment(
            prefix, coalesce(mention, lit("")), kind, lit(None).cast("string")
        )
        return when(kind == "person", transform(words, build_name_segment)).otherwise(
            array(segment)
        )

    return flatten(
        zip_with(
            split(text, MENTION_PATTERN),
            regexp_extract_all(text, lit(MENTION_PATTERN), 0),
            build_segments,
        )
    )


def split_capitalized(segments: Column) -> Column:
    """If a text names a person, split other capitalized words into null-kind segments, as they may be mentions too."""
    null_string = lit(None).cast("string")

    def split_segment(segment: Column) -> Column:
        def build_subsegment(prefix: Column, word: Column) -> Column:
            return when(word.isNull(), segment.withField("before", prefix)).otherwise(
                _make_segment(prefix, word, null_string, null_string)
            )

        words = regexp_extract_all(segment.before, lit(_CAPITALIZED), 0)
        return zip_with(split(segment.before, _CAPITALIZED), words, build_subsegment)

    has_person_name = exists(segments, lambda segment: segment.kind.isin(*NAME_KINDS))
    return when(has_person_name, flatten(transform(segments, split_segment))).otherwise(
        segments
    )


def canonicalize(kind: Column, surface: Column) -> Column:
    """Return a mention's canonical form, ignoring case, spacing, calling code and feminine surname endings."""
    masculine = reduce(
        lambda name, endings: regexp_replace(name, endings[0] + "$", endings[1]),
        SURNAME_ENDINGS,
        surface,
    )
    return (
        when(
            kind.isin("phone", "card", "ssn"),
            regexp_replace(surface, CALLING_CODE_PATTERN + r"|\D", ""),
        )
        .when(kind == "iban", replace(surface, lit(" ")))
        .when(kind == "mac", upper(translate(surface, ":-", "")))
        .when(kind == "ipv6", _normalize_ipv6(surface))
        .when(kind == "street", lower(regexp_replace(surface, STREET_TYPE_PATTERN, "")))
        .when(kind == "surname", lower(masculine))
        .otherwise(lower(surface))
    )


def _normalize_ipv6(address: Column) -> Column:
    """Lowercase an IPv6 address, expand `::` into zero groups and strip leading zeros."""
    zero_groups = repeat(lit("0:"), 8 - regexp_count(address, lit(":")))
    expanded = replace(lower(address), lit("::"), concat(lit(":"), zero_groups))
    return regexp_replace(expanded, rf"(?<=:)0+(?={_HEX})", "")


def _make_segment(
    prefix: Column, surface: Column, kind: Column, gender: Column
) -> Column:
    return struct(
        prefix.alias("before"),
        surface.alias("surface"),
        kind.alias("kind"),
        gender.alias("gender"),
    )


def _infer_gender(mention: Column) -> Column:
    """Infer a person's gender from their title, falling back to their given name."""

    def build_gender_pattern(gender: str) -> str:
        names = (
            names
            for (_, name_gender), names in GIVEN_NAMES.items()
            if name_gender == gender
        )
        return rf"^(?:{_regex_alternation(TITLES['unknown'])}\.? )?{_regex_alternation(TITLES[gender], *names)}\.? "

    return coalesce(
        *(
            when(mention.rlike(build_gender_pattern(gender)), gender)
            for gender in ("female", "male")
        )
    )


def _classify_name_part(word: Column, is_last: Column, gender: Column) -> Column:
    """Return the entity kind of one word of a name. Titles get a null kind and are preserved."""
    return (
        when(word.rlike(f"^{_TITLE}$"), lit(None))
        .when(
            word.rlike(f"^{_regex_alternation(*GIVEN_NAMES.values())}$"), "listed_name"
        )
        .when(is_last | gender.isNull(), "surname")
        .otherwise(concat(gender, lit("_name")))
    )
