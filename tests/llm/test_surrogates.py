import re
from ipaddress import IPv6Address

import pytest

from keyfold.llm.entities import GIVEN_NAMES
from keyfold.llm.surrogates import assign_surrogates, replace_personal_data
from keyfold.runtime import create_local_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_dicts,
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)

# All names, addresses and numbers in this file are synthetic test data.
TEXTS = {
    "email": "Jo.Doe42@Mail.example.com|jo.doe42@mail.example.com|иван@пример.рф",
    "phone": "+1 (511) 555-0187|511.555.0187|+49 30 5550123|+15115550187",
    "card": "4111 1111 1111 1111|4111111111111111|7844238401328224",
    "ip": "203.0.113.25|203.0.113.25|198.51.100.7",
    "account": "DE89 3704 0044 0532 0130 00|078-05-1120",
    "latin": "Jane Quill|Ms. Quill|Dr. Peter Quill|Mrs. Zelda Marsh|Mr. Bilbo Marsh",
    "cyrillic": "Иван Петров|Ольга Петрова",
    "greek": "Νίκος Παπαδόπουλος|Ελένη Παπαδόπουλου",
    "bare": "Quill left.|Mrs. Zelda Quill|Then Zelda met Quill's aunt in Quillon.|Ольга Петрова|Петрова|Marsh",
    "mac": "00:1A:2B:3C:4D:5E|00-1a-2b-3c-4d-5e|00:1a:2b:3c:4d:5f",
    "ipv6": "2001:db8::8a2e:370:7334|2001:0DB8:0000:0000:0000:8A2E:0370:7334|2001:db8:8a2e::370:7334|fe80::1",
    "street": "221 Old Quarry Street|221 Old Quarry St.|9 Mill Lane",
    "long": f"{generate_text(0, 30_000)} 203.0.113.25!! 4111111111111111 a.1@b.org.",
}
NEAR_MISSES = (
    "Version 1.2.3.4.5 of 2024-01-15, 999.1.1.1, ab4111111111111111, Ha Ha, Quill, face::add at 12:30:45, "
    "aa:bb:cc:dd:ee:ff:00:11, 2001:1:2:3:4:5:6:7:8, 3 miles down the Road"
)
CLEAN = [*EDGE_CASE_TEXTS, generate_text(1, 5000), NEAR_MISSES, "a." * 50_000]


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [*TEXTS.values(), *CLEAN]
    docs = with_clashing_columns(
        make_documents_df(
            spark, [*texts, TEXTS["ip"], TEXTS["ip"]], [*range(len(texts)), 3, None]
        )
    )
    result = replace_personal_data(docs, "a key")
    assert result.columns == [*docs.columns, "n_replaced"] and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(result)
    )
    return collect_dicts(result)


def get_replaced_values(rows, case_name):
    return next(
        row["text"] for row in rows if row["doc_id"] == list(TEXTS).index(case_name)
    ).split("|")


def char_classes(text):
    classes = ((r"\d", "9"), ("[a-z]", "a"), ("[A-Z]", "A"), ("[а-я]", "я"))
    return [
        next((symbol for pattern, symbol in classes if re.match(pattern, char)), char)
        for char in text
    ]


@pytest.mark.parametrize("name", ["email", "phone", "card", "ip", "account"])
def test_replaces_values_and_preserves_format(replaced, name):
    for old, new in zip(
        TEXTS[name].split("|"), get_replaced_values(replaced, name), strict=True
    ):
        assert new != old and char_classes(new) == char_classes(old)


def test_surrogates_are_consistent_across_formats_and_documents(replaced):
    emails = get_replaced_values(replaced, "email")
    addresses = get_replaced_values(replaced, "ip")
    phones, cards = (
        [re.sub(r"\D", "", part) for part in get_replaced_values(replaced, name)]
        for name in ("phone", "card")
    )
    assert (
        emails[0].lower() == emails[1]
        and phones[0] == "1" + phones[1] == phones[3]
        and cards[0] == cards[1]
    )
    assert addresses[0] == addresses[1] != addresses[2]
    assert get_replaced_values(replaced, "long")[0].startswith(
        f"{generate_text(0, 30_000)} {addresses[0]}!! {cards[0]} "
    )


def test_check_digits_are_valid(replaced):
    for card in get_replaced_values(replaced, "card"):
        digits = [int(digit) for digit in reversed(card.replace(" ", ""))]
        assert (
            sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]])
            % 10
            == 0
        )
    iban = get_replaced_values(replaced, "account")[0].replace(" ", "")
    assert (
        iban.startswith("DE")
        and int("".join(str(int(x, 36)) for x in iban[4:] + iban[:4])) % 97 == 1
    )


def test_name_surrogates_preserve_gender_script_and_shared_surnames(replaced):
    jane, titled, peter, zelda, bilbo = (
        part.split() for part in get_replaced_values(replaced, "latin")
    )
    assert jane[0] in set(GIVEN_NAMES["Latin", "female"]) - {"Jane"}
    assert peter[1] in set(GIVEN_NAMES["Latin", "male"]) - {"Peter"}
    assert (
        (titled[0], peter[0]) == ("Ms.", "Dr.")
        and zelda[1].endswith("a")
        and bilbo[1].endswith("o")
    )
    assert (
        "Quill" != jane[1] == titled[1] == peter[2] != zelda[2] == bilbo[2] != "Marsh"
    )
    ivan, olga = (part.split() for part in get_replaced_values(replaced, "cyrillic"))
    assert olga[0] in GIVEN_NAMES["Cyrillic", "female"] and re.fullmatch(
        "[А-Я][а-я]+ов", ivan[1]
    )
    assert olga[1] == ivan[1] + "а" != "Петрова"
    nikos, eleni = (part.split() for part in get_replaced_values(replaced, "greek"))
    assert (
        nikos[0] in GIVEN_NAMES["Greek", "male"]
        and eleni[1] == nikos[1].removesuffix("ος") + "ου"
    )


def test_partial_names_are_replaced_only_in_documents_with_full_name(replaced):
    before, full_name, after, olga, petrova, unmatched_surname = get_replaced_values(
        replaced, "bare"
    )
    _, given_name, surname = full_name.split()
    assert (given_name, surname) == (
        get_replaced_values(replaced, "latin")[3].split()[1],
        get_replaced_values(replaced, "latin")[0].split()[1],
    )
    assert (before, after) == (
        f"{surname} left.",
        f"Then {given_name} met {surname}'s aunt in Quillon.",
    )
    assert petrova == olga.split()[1] != "Петрова" and unmatched_surname == "Marsh"


def test_network_address_surrogates_are_valid_and_consistent_across_notations(replaced):
    colon_mac, dash_mac, other_mac = get_replaced_values(replaced, "mac")
    assert (
        re.fullmatch(r"([\dA-F]{2}:){5}[\dA-F]{2}", colon_mac)
        and colon_mac not in TEXTS["mac"]
    )
    assert (
        colon_mac.lower().replace(":", "-") == dash_mac != other_mac.replace(":", "-")
    )
    old = TEXTS["ipv6"].split("|")
    new = get_replaced_values(replaced, "ipv6")
    assert [re.sub(r"\w", "x", part) for part in new] == [
        re.sub(r"\w", "x", part) for part in old
    ]
    compressed, expanded, shifted, link_local = map(IPv6Address, new)
    assert compressed == expanded != shifted and not {
        compressed,
        shifted,
        link_local,
    } & set(map(IPv6Address, old))


def test_street_surrogates_preserve_format_and_suffix(replaced):
    full, abbreviated, other = get_replaced_values(replaced, "street")
    assert (
        re.fullmatch(r"[1-9]\d\d [A-Z][a-z]{2} [A-Z][a-z]{5} Street", full)
        and "Quarry" not in full
    )
    assert abbreviated == full.replace("Street", "St.") and re.fullmatch(
        r"[1-9] (?!Mill)[A-Z][a-z]{3} Lane", other
    )


def test_preserves_text_without_pii_and_keeps_duplicate_rows(replaced):
    assert sorted(
        (row["doc_id"], row["text"]) for row in replaced if not row["n_replaced"]
    ) == list(enumerate(CLEAN, len(TEXTS)))
    duplicates = [
        (row["text"], row["n_replaced"], row["kind"])
        for row in replaced
        if row["doc_id"] in (3, None)
    ]
    assert (
        duplicates == [("|".join(get_replaced_values(replaced, "ip")), 3, "extra")] * 3
    )


def test_surrogates_are_unique_and_disjoint_from_inputs_in_small_value_space(spark):
    values = [f"{number}" for number in range(200, 500)]
    entities = create_local_df(
        spark, [("phone", value) for value in values * 2], "kind string, value string"
    )
    surrogates = collect_by_id(
        assign_surrogates(entities, "a key"), "surrogate", "value"
    )
    assert set(surrogates) == set(values) and len(
        set(surrogates.values()) - set(values)
    ) == len(values)


def test_surrogates_are_determined_by_secret_key(spark):
    entities = create_local_df(
        spark, [("email", "someone@example.org")], "kind string, value string"
    )
    first, repeated, other = (
        assign_surrogates(entities, key).first().surrogate
        for key in ("one", "one", "two")
    )
    assert first == repeated != other


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(make_documents_df(spark, []), "a key").collect() == []
