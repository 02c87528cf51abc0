"""Surrogates for personal data. All persons, numbers and secrets here are made up for the test."""

import re

import pytest

from rxmart.llm.personal_data import _iban_remainder, _luhn, find_entities, replace_personal_data, surrogate

TEXT = ("Mail ann.lee@mail.example.org or call +1 (555) 555-0123. Card 4111 1111 1111 1111, from 10.1.2.3, "
        "IBAN DE89 3704 0044 0532 0130 00, SSN 078-05-1120, password=hunter2hunter2, Mrs. Ann Lee and Mr. Lee.")


def test_kinds_are_found():
    found = [(kind, value) for _, _, kind, value in find_entities(TEXT)]
    assert found == [
        ("email", "ann.lee@mail.example.org"), ("phone", "+1 (555) 555-0123"), ("card", "4111 1111 1111 1111"),
        ("ip", "10.1.2.3"), ("iban", "DE89 3704 0044 0532 0130 00"), ("ssn", "078-05-1120"), ("secret", "hunter2hunter2"),
        ("female", "Ann"), ("family", "Lee"), ("family", "Lee")]
    assert not list(find_entities("Version 1.2.3, 12 of 345 items, 2024-05-06, 10:30, page 1234."))


def test_surrogates_keep_the_format():
    new = {kind: surrogate(b"k", kind, value, 0) for _, _, kind, value in find_entities(TEXT)}
    assert re.fullmatch(r"[a-z]{3}\.[a-z]{3}@[a-z]{4}\.[a-z]{7}\.org", new["email"])
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new["phone"])
    assert re.fullmatch(r"4\d{3} \d{4} \d{4} \d{4}", new["card"]) and _luhn(new["card"].replace(" ", "")) == 0
    assert new["iban"].startswith("DE") and _iban_remainder(new["iban"]) == 1
    assert re.match("[А-Я]", surrogate(b"k", "female", "Анна", 0)) and surrogate(b"k", "family", "LEE", 0).isupper()
    assert surrogate(b"k", "card", "4111111111111111", 0) == new["card"].replace(" ", "")


def test_entities_stay_distinct_and_consistent(spark, documents):
    names = [chr(65 + i % 26) + chr(97 + i // 26) + "son" for i in range(120)]
    texts = [*(f"Dear Mr. {n}, hello." for n in names), f"Mr. {names[3]} met Mr. {names[4]}.", None, "", "Nothing here: 12 + 3 = 15", TEXT]
    rows = replace_personal_data(documents(texts), "key").select("document.*", "replaced").orderBy("doc_id").collect()
    new = [re.fullmatch(r"Dear Mr\. (.+), hello\.", r.text)[1] for r in rows[:120]]
    assert len(set(new)) == 120 and not set(new) & set(names)
    assert rows[120].text == f"Mr. {new[3]} met Mr. {new[4]}."
    assert [r.text for r in rows[121:124]] == texts[121:124] and [r.replaced for r in rows[120:]] == [2, 0, 0, 0, 10]
    assert not any(value in rows[124].text for _, _, _, value in find_entities(TEXT) if len(value) > 3)
    assert rows[0].document == "x"
    assert replace_personal_data(documents([]), "key").isEmpty()


def test_names_whose_upper_case_has_more_letters():
    assert [v for *_, v in find_entities("Herr Voß kam. VOSS ging.")] == ["Voß", "VOSS"]


def test_every_mention_of_a_person_is_replaced(documents):
    texts = ["Berg's office: Mrs. Anna Berg called. Berg said that Anna and BERG agree.",
             "Prof. Dr. Berg met Dr. Zorla O'Brien-Keller. Keller and O'Brien left with Zorla.",
             "Dear Zorla, my name is Peter von Holmen. Holmen, yes.\nKind regards,\nPeter",
             "Yesterday Maria Lopez Street was closed, said Lopez.", "Dear Sir, the Doctor is in. Dear Customers, hello."]
    rows = replace_personal_data(documents(texts), "key").select("document.*", "replaced").orderBy("doc_id").collect()
    assert [r.replaced for r in rows] == [6, 7, 5, 3, 0] and rows[4].text == texts[4]
    assert not any(re.search("anna|berg|zorla|brien|keller|peter|holmen|maria|lopez", r.text, re.I) for r in rows)
    family, given, again, said, first, upper = re.fullmatch(
        r"(.+)'s office: Mrs\. (.+) (.+) called\. (.+) said that (.+) and (.+) agree\.", rows[0].text).groups()
    assert family == again == said == upper.title() and given == first and upper.isupper()
    assert rows[1].text.startswith(f"Prof. Dr. {family} met Dr. ")


@pytest.mark.parametrize("number", [
    "+33 1 23 45 67 89", "01 23 45 67 89", "01.23.45.67.89", "0612345678", "+33 (0)1 23 45 67 89", "0033 1 23 45 67 89",
    "+49 30 1234567", "030 1234567", "(030) 1234567", "0171/1234567", "+49 (0)171 123 45 67", "+4930123456",
    "+34 612 34 56 78", "612 34 56 78", "91 123 45 67", "+34 912 345 678", "+7 495 123-45-67", "8 (495) 123-45-67",
    "+1 (555) 555-0123", "555-555-0123", "+44 20 7946 0018", "020 7946 0018"])
def test_phone_numbers_of_many_countries(number):
    assert [e[2:] for e in find_entities(f"Tel. {number}, or 12 others.")] == [("phone", number)]
    assert [e[2] for e in find_entities(f"{number} 190.137.223.204")] == ["phone", "ip"]
    new = surrogate(b"k", "phone", number, 0)
    assert new != number and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", number)


def test_dates_and_amounts_are_no_phone_numbers():
    text = "On 01.02.2024 10:30, 05/06/2024, 03-04-24 12 or 2024-05-06: 0.123456789, 1,05 300 400, 08.30-17.00, 00 12."
    assert not list(find_entities(text))
    assert [e[3] for e in find_entities("01.02.2024 0171 1234567")] == ["0171 1234567"]


def test_short_addresses_do_not_run_out_of_surrogates(documents):
    """Made-up addresses of a form that has only 676 surrogates of its length."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    real = [f"{a}@{b}.com" for a in letters for b in letters][:400]
    rows = replace_personal_data(documents([f"Write to {address} today." for address in real]), "k").collect()
    new = [row.document.text.split()[2] for row in rows]
    assert len(set(new)) == 400 and not set(new) & set(real)


@pytest.mark.parametrize("text, names", [
    ("Yuki Tanaka met Priya Sharma.", "Yuki Tanaka Priya Sharma"), ("Aisha Khan and Kwame Mensah left.", "Aisha Khan Kwame Mensah"),
    ("Zorla Quimby lives in Ohio; Quimby is well.", "Zorla Quimby Quimby"), ("Zorla Quimby wohnt in Bonn.", "Zorla Quimby"),
    ("The Company lives in fear. Big Data was late.", "")])
def test_names_of_many_cultures(text, names):
    assert " ".join(value for *_, value in find_entities(text)) == names


@pytest.mark.parametrize("street, form", [
    ("12 Main Street", r"\d\d \w+ Street"), ("221B Baker St", r"\d{3}B \w+ St"), ("5 Old Mill Road", r"\d \w+ \w+ Road"),
    ("Hauptstraße 15", r"\w+straße \d\d"), ("Berliner Str. 7a", r"\w+ Str\. \da"), ("3 avenue Victor Hugo", r"\d avenue \w+ \w+"),
    ("14 bis, rue de la Paix", r"\d\d bis, rue de la \w+"), ("Calle de Alcalá 45", r"Calle de \w+ \d\d")])
def test_street_addresses(street, form):
    assert [e[2:] for e in find_entities(f"Post an: {street}, bitte.")] == [("street", street)]
    new = [surrogate(b"k", "street", street, attempt) for attempt in range(3)]
    assert len({street, *new}) == 4 and all(re.fullmatch(form, value) for value in new)


def test_numbers_beside_other_words_are_no_streets():
    assert not list(find_entities("In 2020 The Main Road opened. Er belegte Platz 3 von 12. On 12 May Alice left Unit 7."))


def test_a_large_name_space_needs_few_redraws():
    names = {surrogate(b"k", "family", f"Name{i}", 0) for i in range(500)}
    assert len(names) > 450 and not any("-" in name for name in names)
