"""Replacing personal data by keyed look-alikes, with built-in functions only.

An entity's surrogate is drawn from an HMAC of its canonical form, so the key decides it and every
mention in the corpus gets the same. It keeps the kind, the script, the gender and the format. Surrogates
are then checked against each other and against all real entities, and those that collide are drawn
again. Only documents that mention something are stored or shuffled.
"""

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_zip_with,
    min_by,
    monotonically_increasing_id,
    overlay,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from keyfold.llm.entities import (
    GIVEN_NAMES,
    MENTION_PATTERN,
    NAME_KINDS,
    CALLING_CODE_PATTERN,
    STREET_TYPE_PATTERN,
    SURNAME_ENDINGS,
    canonicalize,
    split_capitalized,
    split_mentions,
)
from keyfold.llm.spread import salted_left_join
from keyfold.runtime import materialize

# Per script: the consonants and vowels of invented words, and how a surname, a woman's and a man's name end.
_SCRIPTS = {
    "Cyrillic": ("бгдзклмнпрст", "аеиоу", "ов", "ия", "ей"),
    "Greek": ("γδκλμνπρτ", "αειο", "ος", "α", "ης"),
    "Latin": ("bdfgklmnprstv", "aeiou", "er", "a", "o"),
}
# After this many collisions an entity's format counts as crowded, and its surrogates get longer.
_SAME_LENGTH_ATTEMPTS = 4
_MAX_ATTEMPTS = 64
_ENTITY_KEY_COLUMNS = ["kind", "value"]
# What an IPv6 group holds beyond its leading zeros.
_SIGNIFICANT_DIGITS = r"[1-9A-Fa-f][\dA-Fa-f]*"

_Sampler = Callable[[Column | int, Column | int], Column]


def replace_personal_data(
    docs: DataFrame, key: str, text_col: str = "text"
) -> DataFrame:
    """Every row with surrogates in its text, and their number as `n_replaced`.

    It covers e-mail, street, IP and hardware addresses, phone, card, social security and bank account
    numbers, and names in Latin, Cyrillic or Greek script that start with a title or a common given name.
    A word of such a name is also replaced wherever else its document has it. Different entities get
    different surrogates, and one entity the same in every spelling and document. No surrogate is a real
    entity of the corpus, except that listed given names trade places with each other.

    Null, empty and clean texts come back as they are. Repeated rows stay repeated, and other columns stay,
    except one named `n_replaced`. An empty table gives an empty result. Values derived from `key` appear
    in query plans, so treat event logs as secret too.
    """
    mentions_someone = coalesce(col(text_col).rlike(MENTION_PATTERN), lit(False))
    docs = docs.withColumn("n_replaced", lit(0).cast("long"))
    affected = docs.filter(mentions_someone).select(
        monotonically_increasing_id().alias("row"),
        struct("*").withField(text_col, lit("")).alias("doc"),
        split_mentions(col(text_col)).alias("pieces"),
    )
    affected = materialize(
        affected.withColumn("pieces", split_capitalized(col("pieces")))
    )
    mentions = materialize(
        _extract_mentions(affected).withColumn(
            "value", canonicalize(col("kind"), col("surface"))
        )
    )

    replaced = salted_left_join(
        mentions, assign_surrogates(mentions, key), _ENTITY_KEY_COLUMNS, ["row"]
    )
    by_row = replaced.groupBy("row").agg(
        collect_list(struct("at", _format_surrogate().alias("new"))).alias("new")
    )
    rewritten = col("doc").withField(
        text_col, _apply_replacements(col("pieces"), col("new"))
    )
    rewritten = rewritten.withField("n_replaced", size("new").cast("long"))
    changed = affected.join(by_row, "row", "left").withColumn(
        "new", coalesce("new", array())
    )
    return docs.filter(~mentions_someone).unionByName(
        changed.select(rewritten.alias("doc")).select("doc.*")
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A `surrogate` for each distinct `kind` and canonical `value`, unlike every other surrogate and real value.

    Of the entities that draw the same surrogate, the least value keeps it and the others draw again.
    """
    pending = materialize(entities.select(*_ENTITY_KEY_COLUMNS).distinct())
    taken = pending.filter(col("kind") != "listed_name").select(
        "kind", col("value").alias("surrogate")
    )
    settled = []
    for attempt in range(_MAX_ATTEMPTS):
        seed = _hmac(key, concat_ws(":", "kind", lit(attempt), "value"))
        drawn = pending.withColumn("seed", seed).select(
            *_ENTITY_KEY_COLUMNS, _generate_candidate(key, attempt).alias("surrogate")
        )
        claims = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        granted = claims.join(taken, ["kind", "surrogate"], "left_anti")
        outcome = materialize(pending.join(granted, _ENTITY_KEY_COLUMNS, "left"))
        settled.append(outcome.filter(col("surrogate").isNotNull()))
        pending = outcome.filter(col("surrogate").isNull()).select(*_ENTITY_KEY_COLUMNS)
        if pending.isEmpty():
            return reduce(DataFrame.union, settled)
        taken = taken.union(settled[-1].select("kind", "surrogate"))
    raise RuntimeError(
        f"Some entities found no free surrogate in {_MAX_ATTEMPTS} draws: their kind has too few values"
    )


def _extract_mentions(affected: DataFrame) -> DataFrame:
    """The pieces that have a kind, and those that repeat a word of a name in their row, with that word's kind."""
    pieces = affected.select("row", posexplode("pieces").alias("at", "piece"))
    pieces = pieces.select("row", "at", "piece.kind", "piece.surface", "piece.gender")
    names = pieces.filter(col("kind").isin(*NAME_KINDS)).groupBy("row", "surface")
    names = names.agg(min_by(struct("kind", "gender"), "at").alias("first")).select(
        "row", "surface", "first.*"
    )
    words = pieces.filter(col("kind").isNull() & (col("surface") != "")).drop(
        "kind", "gender"
    )
    return pieces.filter(col("kind").isNotNull()).unionByName(
        words.join(names, ["row", "surface"])
    )


def _hmac(key: str, message: Column) -> Column:
    """HMAC-SHA256, under the SHA-256 digest of `key`."""
    block = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner, outer = (lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return sha2(
        concat(outer, unhex(sha2(concat(inner, message.cast("binary")), 256))), 256
    )


def _generate_candidate(key: str, attempt: int) -> Column:
    """A canonical surrogate for each row's `kind` and `value`, drawn from its `seed`."""
    kind = col("kind")
    value = col("value")
    extra = attempt // _SAME_LENGTH_ATTEMPTS

    def draw(at: Column | int, choices: Column | int) -> Column:
        return pmod(xxhash64("seed", lit(at)), lit(choices)).cast("int")

    def digits(count: Column) -> Column:
        return array_join(
            transform(sequence(lit(1), count + extra), lambda at: draw(at, 10)), ""
        )

    return (
        when(kind == "email", _generate_email(value, draw, extra))
        .when(kind == "ip", _generate_ipv4(value, draw, any_length=extra > 0))
        .when(kind == "ipv6", _generate_hex_groups(value, draw))
        .when(kind == "mac", upper(substring("seed", 1, 12)))
        .when(kind == "street", _generate_street_address(value, draw, extra))
        .when(
            kind == "card",
            _with_luhn_digit(concat(left(value, lit(1)), digits(length(value) - 2))),
        )
        .when(
            kind == "iban",
            _with_iban_check_digits(left(value, lit(2)), digits(length(value) - 4)),
        )
        .when(
            kind.isin("phone", "ssn"),
            concat((2 + draw(0, 7)).cast("string"), digits(length(value) - 1)),
        )
        .when(kind == "listed_name", _build_given_name_map(key)[value])
        .otherwise(_generate_name(kind, value, draw, extra))
    )


def _by_script(sample: Column, build: Callable[..., Column]) -> Column:
    """What `build` makes from the letters and endings of `sample`'s script. Latin stands in for the others."""
    others = (
        when(sample.rlike(rf"\p{{Is{name}}}"), build(*_SCRIPTS[name]))
        for name in _SCRIPTS
        if name != "Latin"
    )
    return coalesce(*others, build(*_SCRIPTS["Latin"]))


def _sample_letter(at: Column, draw: _Sampler, consonants: str, vowels: str) -> Column:
    alphabet = when(at % 2 == 0, consonants).otherwise(vowels)
    return substr(alphabet, draw(at, length(alphabet)) + 1, lit(1))


def _randomize_alphanumerics(text: Column, draw: _Sampler) -> Column:
    """Other letters and digits in the same places. Marks stay."""

    def replaced(character: Column, at: Column) -> Column:
        letter = _by_script(
            character,
            lambda consonants, vowels, *_: _sample_letter(at, draw, consonants, vowels),
        )
        digit = when(character.rlike(r"\d"), draw(at, 10).cast("string"))
        return digit.when(character.rlike(r"\p{L}"), letter).otherwise(character)

    return array_join(transform(split(text, ""), replaced), "")


def _generate_email(value: Column, draw: _Sampler, extra: int) -> Column:
    """An address of the same shape under the same top-level domain."""
    private = concat(lit("0" * extra), regexp_replace(value, r"\.[^.]*$", ""))
    return concat(
        _randomize_alphanumerics(private, draw), regexp_extract(value, r"\.[^.]*$", 0)
    )


def _generate_street_address(value: Column, draw: _Sampler, extra: int) -> Column:
    """A house number, which does not start with 0, and a street's name of the same shape."""
    rest = concat(lit("0" * extra), substr(value, lit(2)))
    return concat(
        (1 + draw(-1, 9)).cast("string"), _randomize_alphanumerics(rest, draw)
    )


def _generate_hex_groups(value: Column, draw: _Sampler) -> Column:
    """Other groups of the same lengths. Zero groups stay, so every short spelling fits, as does the first digit."""

    def group(old: Column, at: Column) -> Column:
        least = F.pow(16, length(old) - 1).cast("int")
        return when(old == "0", old).otherwise(
            lower(F.hex(least + draw(at, 15 * least)))
        )

    drawn = array_join(transform(split(value, ":"), group), ":")
    return overlay(drawn, left(value, lit(1)), 1)


def _generate_ipv4(value: Column, draw: _Sampler, any_length: bool) -> Column:
    def octet(old: Column, at: Column) -> Column:
        same_length = when(length(old) == 1, draw(at, 10)).when(
            length(old) == 2, 10 + draw(at, 90)
        )
        return (
            draw(at, 256) if any_length else same_length.otherwise(100 + draw(at, 156))
        )

    return array_join(transform(split(value, r"\."), octet), ".")


def _with_luhn_digit(number: Column) -> Column:
    def worth(digit: Column, at: Column) -> Column:
        return (
            when(at % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(number), ""), worth),
        lit(0),
        lambda so_far, x: so_far + x,
    )
    return concat(number, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(country: Column, account: Column) -> Column:
    def fold(rest: Column, character: Column) -> Column:
        return concat(rest.cast("string"), conv(character, 36, 10)).cast("int") % 97

    rest = aggregate(split(concat(account, country, lit("00")), ""), lit(0), fold)
    return concat(country, lpad((98 - rest).cast("string"), 2, "0"), account)


def _generate_name(kind: Column, value: Column, draw: _Sampler, extra: int) -> Column:
    def build(
        consonants: str, vowels: str, surname: str, female: str, male: str
    ) -> Column:
        places = sequence(
            lit(0), 2 * (greatest(shiftright(length(value), 1) - 1, lit(1)) + extra)
        )
        stem = array_join(
            transform(places, lambda at: _sample_letter(at, draw, consonants, vowels)),
            "",
        )
        return concat(
            stem,
            when(kind == "surname", surname)
            .when(kind == "female_name", female)
            .otherwise(male),
        )

    return _by_script(value, build)


def _build_given_name_map(key: str) -> Column:
    """A map from each listed given name to the next of its script and gender, in an order that the key decides."""
    trades = {}
    for names in GIVEN_NAMES.values():
        ring = sorted(
            map(str.lower, names),
            key=lambda name: hashlib.sha256(f"{key}:{name}".encode()).digest(),
        )
        trades.update(zip(ring, ring[1:] + ring[:1], strict=True))
    return str_to_map(
        lit(",".join(f"{name}:{other}" for name, other in trades.items()))
    )


def _format_surrogate() -> Column:
    """A mention's `surrogate`, written the way its `surface` is."""
    kind = col("kind")
    surface = col("surface")
    surrogate = col("surrogate")

    def filled(marks: Column, parts: Column) -> Column:
        return array_join(
            zip_with(marks, parts, lambda mark, part: concat_ws("", mark, part)), ""
        )

    characters = filled(
        split(regexp_replace(surface, CALLING_CODE_PATTERN, ""), r"[A-Za-z\d]"),
        split(surrogate, ""),
    )
    number = concat(regexp_extract(surface, CALLING_CODE_PATTERN, 0), characters)
    groups = regexp_extract_all(surrogate, lit(_SIGNIFICANT_DIGITS), 0)
    in_hex = when(kind == "mac", characters).otherwise(
        filled(split(surface, _SIGNIFICANT_DIGITS), groups)
    )

    def cased(old: Column, new: Column) -> Column:
        return when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new)

    feminine = reduce(
        lambda name, ends: regexp_replace(name, ends[1] + "$", ends[0]),
        SURNAME_ENDINGS,
        surrogate,
    )
    return (
        when(kind.isin("phone", "card", "ssn", "iban"), number)
        .when(kind.isin("mac", "ipv6"), cased(surface, lower(in_hex)))
        .when(
            kind == "street",
            concat(initcap(surrogate), regexp_extract(surface, STREET_TYPE_PATTERN, 0)),
        )
        .when(
            kind == "email",
            array_join(zip_with(split(surface, ""), split(surrogate, ""), cased), ""),
        )
        .when((kind == "surname") & (col("gender") == "female"), initcap(feminine))
        .otherwise(initcap(surrogate))
    )


def _apply_replacements(pieces: Column, replacements: Column) -> Column:
    """The text of `pieces`, in which some surfaces give way to structs of `at` and `new`."""
    originals = map_from_arrays(sequence(lit(0), size(pieces) - 1), pieces.surface)
    chosen = map_zip_with(
        originals,
        map_from_entries(replacements),
        lambda _, old, new: coalesce(new, old),
    )
    surfaces = sort_array(map_entries(chosen)).value
    return array_join(
        zip_with(
            pieces.before, surfaces, lambda before, surface: concat(before, surface)
        ),
        "",
    )
