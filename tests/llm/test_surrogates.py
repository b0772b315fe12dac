import re
from collections import Counter
from itertools import product

from tillstar.llm.surrogates import ENTITY, _checksum, permuted, replaced, surrogate, with_surrogates

KEY = b"a key for tests only"
# All people, numbers and secrets here are made up for the test.
TEXTS = ["Ask Mrs. Anna Keller or mrs. x at anna.keller7@mail.example.com, +1 (377) 555-0271.", "anna.KELLER7@mail.example.com was 10.20.30.40!",
         "card 4539 1488 0343 6467 or 4539148803436467, not 4539148803436468", 'token = "87e15d78b9d8ef29b6c10061e3551a60fa07e990"###', "Señora Ñuñez"]


def test_permutation():
    for base, size in ((10, 1), (10, 3), (26, 2), (3, 5)):
        assert len({tuple(permuted(list(d), base, KEY)) for d in product(range(base), repeat=size)}) == base**size


def test_form_and_coreference(docs):
    got = {r.doc_id: r for r in with_surrogates(docs(list(enumerate(TEXTS))), KEY).collect()}
    assert [got[i].n_replaced for i in range(5)] == [3, 2, 3, 1, 1]
    shape = lambda t: re.sub(r"\d", "9", re.sub(r"[^\W\d_]", "a", t))
    for i in (0, 2, 4):
        assert shape(got[i].text) == shape(TEXTS[i])
    for i, text in enumerate(TEXTS):
        assert not any(m[0] in got[i].text for m in ENTITY.finditer(text))
    assert re.search(r"Mrs\. \w+a \w+r or mrs\. x at ", got[0].text)
    mail = re.search(r"\S+@\S+\.com", got[0].text)[0]
    assert mail.lower() in got[1].text.lower() and re.search(r"\d+(\.\d+){3}!", got[1].text)
    first, second, third = re.findall(r"\d[\d ]{14,}\d", got[2].text)
    assert first.replace(" ", "") == second and _checksum(second) and not _checksum(third)


def test_forms_of_personal_data():
    # Numbers and secrets are made up for the test.
    for value in ("(377) 555-0271", "377-555-0271", "api_key=abcd1234efgh", "password: correct-horse-battery", 'secret_key = "s3cr3tvalue"', "078-05-1120",
                  "DE89 3704 0044 0532 0130 00", "2001:db8:85a3:0:0:8a2e:370:7334", "fe80::1ff:fe23:4567:890a", "password=correct-horse-battery"):
        text, count = replaced(f"It is {value} here.", KEY)
        assert count == 1 and value.split("=")[-1].split(": ")[-1].strip('" ') not in text and len(text) == len(value) + 12
    account = re.search("DE.*00|DE[0-9 ]+[0-9]", replaced("DE89 3704 0044 0532 0130 00", KEY)[0])[0].replace(" ", "")
    assert int(account[4:] + "1314" + account[2:4]) % 97 == 1
    for text in ("On 2019-05-12 at 12:30:45 we sold 12 000 000 of 3.141.592.", "The secret: ingredients matter", "password: whatever you like"):
        assert replaced(text, KEY) == (text, 0)


def test_names_without_their_title():
    text, count = replaced("Anna Keller came. Mrs Anna Keller met Mr Keller; Anna left.", KEY)  # made-up people
    first, last = re.match(r"(\w+a) (\w+r) came", text).groups()
    assert (first, last) != ("Anna", "Keller") and count == 5
    assert text == f"{first} {last} came. Mrs {first} {last} met Mr {last}; {first} left."


def test_distinct_values_stay_apart():
    values = [f"{a}.{b}.0.9" for a in range(1, 100) for b in range(100)]
    assert len({surrogate("ip", v, KEY) for v in values}) == len(values)


def test_odd_rows(docs):
    got = with_surrogates(docs([(1, "x"), (1, "x"), (None, None), (2, "1" * 5000)]).selectExpr("*", "1 AS id"), KEY)
    assert Counter((r.doc_id, len(r.text)) for r in got.collect()) == {(1, 1): 2, (None, 0): 1, (2, 5000): 1}
    assert with_surrogates(docs([]), KEY).count() == 0
