"""Pseudonyms and main-text extraction.  All personal data here is made up for the tests."""

from __future__ import annotations

import random
import re
import time
from datetime import datetime

from pyspark.sql import functions as F

from alphaloom.llm import main_text, pseudonyms


def luhn(number: str) -> bool:
    digits = [int(d) for d in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_values_keep_their_format_and_stay_linked(spark):
    rows = [
        (1, "Card 4111 1111 1111 1111, born 1980-02-29, call +1 (212) 555-0100."),
        (2, "Again 1980-02-29 and 4111 1111 1111 1111; host 10.0.0.255, ssn 078-05-1120"),
        (3, "Version 1.2.3, order 4111111111111112, date 2021-02-30, 300.1.1.1, year 2020"),
        (4, None),
        (5, ""),
    ]
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    card, born = re.search(r"Card ([\d ]+), born (\S+),", found[1].text).groups()
    assert luhn(card) and re.fullmatch(r"(\d{4} ?){4}", card) and card != "4111 1111 1111 1111"
    assert card in found[2].text and born in found[2].text and born != "1980-02-29"
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.$", found[1].text) and found[2].replaced == 4
    assert found[3].text == rows[2][1] and found[3].replaced == 0
    assert found[4].text is None and found[5].text == ""


def pseudonymised(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in sorted(pseudonyms.pseudonymise(rows, "k").collect())]


def test_neighbouring_numbers_are_replaced_one_by_one(spark):
    values = {  # all made up, or numbers reserved for tests
        "card": "4111 1111 1111 1111",
        "plain": "4111111111111111",
        "amex": "3782 822463 10005",
        "long": "6304 0000 0000 0000 000",
        "date": "2024-01-15",
        "phone": "555-123-4567",
        "social": "078-05-1120",
    }
    alone = dict(zip(values, pseudonymised(spark, values.values()), strict=True))
    assert all(alone[k] != v and re.sub(r"\d", "0", alone[k]) == re.sub(r"\d", "0", v) for k, v in values.items())
    pairs = [(a, b) for a in values for b in values]
    assert pseudonymised(spark, [f"{values[a]} {values[b]}" for a, b in pairs]) == [f"{alone[a]} {alone[b]}" for a, b in pairs]
    after = [" 12/27", " 123", "-123", " 12/27 123"]
    assert pseudonymised(spark, [values[k] + x for k in ("card", "plain") for x in after]) == [
        alone[k] + x for k in ("card", "plain") for x in after
    ]


def test_numbers_and_dates_of_other_countries(spark):
    numbers = ["+49 30 1234567", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+442079460958", "+33 6 12 34 56 78", "+351 912 345 678"]  # made up
    found = pseudonymised(spark, [f"Call {n}, or 555-123-4567." for n in numbers])
    for number, text in zip(numbers, found, strict=True):
        assert number not in text and "555-123-4567" not in text
        assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"Call {number}, or 555-123-4567.")
        assert text.startswith(f"Call {number[:3]}")
    assert len({re.sub(r"\(0\)|\D", "", text) for text in found[1:4]}) == 1
    assert pseudonymised(spark, ["+49 30 1234567 2024-01-15"])[0].split() == " ".join(pseudonymised(spark, ["+49 30 1234567", "2024-01-15"])).split()

    dates = ["31.12.1999", "12/31/1999", "31/12/1999", "03/04/2001", "1.2.2003", "31-12-1999", "1999-12-31"]
    new = pseudonymised(spark, dates)
    forms = [("%d.%m.%Y",), ("%m/%d/%Y",), ("%d/%m/%Y",), ("%d/%m/%Y", "%m/%d/%Y"), ("%d.%m.%Y",), ("%d-%m-%Y",), ("%Y-%m-%d",)]
    for old, put, kinds in zip(dates, new, forms, strict=True):
        assert old != put and all(datetime.strptime(put, kind) for kind in kinds)
    same = ["31.02.1999", "13/13/1999", "version 1.2.3", "1/2/3"]
    assert pseudonymised(spark, same) == same
    month = [f"{m:02}/{d:02}/2001" for m in range(1, 13) for d in range(1, 29)]
    assert len(set(pseudonymised(spark, month))) == len(month)


def test_feistel_is_a_permutation(spark):
    pairs = spark.range(21).select((F.col("id") / 7).cast("long").alias("a"), (F.col("id") % 7).alias("b"))
    mixed = pairs.select(pseudonyms.feistel("k", "test", F.col("a"), F.col("b"), F.lit(3), F.lit(7)).alias("m")).collect()
    assert {(r.m.high, r.m.low) for r in mixed} == {(a, b) for a in range(3) for b in range(7)}


PAGE = """<!DOCTYPE html><html><head><title>T</title></head><body class="page">
<header><a href="/">Home</a></header><div class="cookie-notice">We use cookies. Please accept them all today.</div>
<div id="content"><h1>A title</h1><p>Tom &amp; Ann  went
home, as <b>all</b> others did on that day.<p>Yes.</p><script>if (a < b) { "</p>" }</script>
<div class="ad">Buy now, while it lasts, for less than ever before!</div><p>The end of the story came late.</p></div>
<section id="comments"><p>A reader says that this is a very long and winding remark.</p></section>
<form><label>Mail</label></form><footer>&copy; Someone</footer>"""


def test_main_text_of_a_page(spark):
    text = "A title Tom & Ann went home, as all others did on that day. Yes. The end of the story came late."
    rows = [(1, PAGE, "clash"), (2, None, None), (3, "", None), (4, "<p" * 2_000, None), (5, "<div>" * 3_000 + "deep", None)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [r.text for r in found[:3]] == [text, "", ""] and len(found) == 5


STORY = "The river rose all night, and by the morning the lower street stood under water."


def test_unclosed_head_and_self_closed_elements():
    for start in (
        "<html><head><title>T</title><meta charset=utf-8><body>",
        "<head><title>T</title><script>'<div>not text</div>'</script>",
        "<head><title>T</title></head><body><svg class='i' width=\"5\" />",
        "<body><svg/><iframe src='x'/><a name='top'/>",
    ):
        assert main_text.extract(f"{start}<article><p>{STORY}</p></article>") == STORY
    assert main_text.extract(f"<svg><text>Chart</text></svg><article><a href=http://a.org/>A</a><p>{STORY}</p></article>").endswith(STORY)


def test_names_that_only_contain_a_boilerplate_word():
    menu, short = "<nav><a href='/'>Home</a></nav>", "<h2>Floods</h2><p>It rained.</p>"
    wanted = f"Floods It rained. {STORY}"
    for page in (
        f"{menu}<article class='post hentry tag-python tag-social'>{short}<p>{STORY}</p></article>",
        f"{menu}<div class='content has-sidebar'>{short}<p>{STORY}</p></div>",
        f"<form id='aspnetForm'>{menu}<div class='content'>{short}<p>{STORY}</p></div></form><footer><div class='text'>Imprint</div></footer>",
        f"<div class='widget'>{menu}<article>{short}<p>{STORY}</p></article></div>",
    ):
        assert main_text.extract(page) == wanted
    remarks = "<article class='comment-body'><p>A reader says that this is a very long and winding remark.</p></article>" * 9
    page = f"<article>{short}<p>{STORY}</p></article><div class='comments-area'>{remarks}</div><div class='site-footer'>Imprint of the paper.</div>"
    assert main_text.extract(page) == wanted


def brute_cut(odds, edges):
    """Least cost over all labellings: a kept node costs its sink capacity, a dropped one its source capacity."""
    n = len(odds)
    return min(
        sum(max(-x, 0) if m >> i & 1 else max(x, 0) for i, x in enumerate(odds)) + sum(c for a, b, c in edges if (m >> a ^ m >> b) & 1)
        for m in range(1 << n)
    )


def test_cut_is_minimal():
    rng = random.Random(8)
    for _ in range(60):
        odds = [rng.uniform(-3, 3) for _ in range(8)]
        edges = [(i, i + 1, rng.uniform(0, 2)) for i in range(7)] + [(0, 5, 1.0), (2, 7, 0.5)]
        keep = main_text.source_side(odds, edges)
        source_cost = sum(max(-x, 0) if k else max(x, 0) for k, x in zip(keep, odds, strict=True))
        source_cost += sum(c for a, b, c in edges if keep[a] != keep[b])
        assert abs(source_cost - brute_cut(odds, edges)) < 1e-9


def test_mail_addresses_of_any_length(spark):
    long = "a@b" + ".cd" * 20_000
    found = pseudonymised(spark, [f"x {long}. y", "me@mail.example.org.", "no@host", "a@b.c"])
    assert re.fullmatch(r"x \S{5,200}\. y", found[0]) and "mail.example" not in found[1] and found[1].endswith(".")
    assert found[2] == "no@host" and found[3] != "a@b.c"


def test_unusual_pages_take_seconds_at_most():
    """Many blocks, and markup that is never closed."""
    story = "".join(f"<p>{STORY}</p><p>Part {i}</p><p><a href=/{i}>{i}</a></p>" for i in range(7_000))
    started = time.monotonic()
    assert main_text.extract(f"<article>{story}</article>").count(STORY) == 7_000
    main_text.extract(story)
    for start in ("<", "<a ", "<p", "<a '", '<a b="', "<script ", "<!", "<!--", "</", "<a / "):
        main_text.extract(start * (1_000_000 // len(start)))
    assert time.monotonic() - started < 30


def test_text_with_an_open_bracket_stays():
    assert main_text.extract(f"<article><p>Where x <y holds. {STORY}</p></article>") == f"Where x <y holds. {STORY}"


def test_list_of_links_in_an_article_stays():
    links = "".join(f"<li><a href=/{x}>{x}</a></li>" for x in ("Dams", "Floods", "Rivers"))
    page = f"<nav><ul>{links}</ul></nav><article><h1>Water</h1><p>{STORY}</p><p>{STORY}</p><ul>{links}</ul></article><ul>{links}</ul>"
    assert main_text.extract(page) == f"Water {STORY} {STORY} Dams Floods Rivers"


def account_is_valid(number: str) -> bool:
    plain = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_account_numbers_stay_valid_and_linked(spark):
    accounts = [  # published examples, none of them anyone's
        "DE89 3704 0044 0532 0130 00",
        "DE89370400440532013000",
        "GB82 WEST 1234 5698 7654 32",
        "FR14 2004 1010 0505 0001 3M02 606",
        "NO93 8601 1117 947",
        "BE68 5390 0754 7034",
        "PL61 1090 1014 0000 0712 1981 2874",
    ]
    found = pseudonymised(spark, [f"Pay {a} EUR 100 on 1999-12-31, please" for a in accounts])
    shape = lambda text: re.sub(r"\d", "0", text)
    new = []
    for account, text in zip(accounts, found, strict=True):
        put = text[4 : 4 + len(account)]
        assert put != account and shape(put) == shape(account) and account_is_valid(put) and text[4 + len(account) :].startswith(" EUR 100 on ")
        new.append(put)
    assert new[0].replace(" ", "") == new[1]
    same = ["DE89 3704 0044 0532 0130 01", "XX12 3456", "Model AT20 with 20 parts"]
    assert pseudonymised(spark, same) == same


def test_long_internet_addresses(spark):
    written = ["2001:db8::1", "2001:0DB8:0:0:0:0:0:1", "2001:db8:0:0::1", "2001:db8::2", "fe80::"]  # reserved for examples
    first, again, third, other, short = pseudonymised(spark, [f"from {a}." for a in written])
    assert first == again == third != other and re.fullmatch(r"from 2001:db8(:[0-9a-f]{1,4}){6}\.", first)
    assert re.fullmatch(r"from fe80:0(:[0-9a-f]{1,4}){6}\.", short)
    same = ["at 12:30:45", "std::string", "abc::def", "1:2:3:4:5:6:7:8:9", "a1::b2::c3", "ratio 3:4"]
    assert pseudonymised(spark, same) == same


def test_mail_addresses_and_dates_in_other_forms(spark):
    mails = ["jörg.müller@exämple.de", "иван@пример.рф", "用户@例子.中国", "jörg@example.org"]  # made up
    for mail, text in zip(mails, pseudonymised(spark, [f"An {m}, bitte" for m in mails]), strict=True):
        assert re.fullmatch(r"An [0-9a-f]{12}@mail\.invalid, bitte", text), mail
    slashes, dots, hyphens = pseudonymised(spark, ["1980/02/29", "1980.02.29", "1980-02-29"])
    assert slashes != "1980/02/29" and slashes.replace("/", "-") == dots.replace(".", "-") == hyphens
    same = ["1981/02/29", "http://a.org/2024/01/15/x", "1980/02.29"]
    assert pseudonymised(spark, same) == same
