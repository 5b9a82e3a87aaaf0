"""Web pages, archives and preference pairs."""

from __future__ import annotations

from keelpath.llm.pages import extract_pages
from keelpath.llm.preference import format_preferences
from keelpath.llm.warc import archive_pages, archive_round_trip, digest, use_warc

PAGES = "page_id long, url string, html string"


def test_the_article_is_all_that_stays(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav>"
        "<div class='cookie-notice'>Accept</div><article><h1>Head&amp;line</h1><p>One <b>bold\n</b> word<p>Two&nbsp;x"
        "<div class=comments>First!</div></article><footer>&copy;</footer>"
    )
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "nonsense", "<p>plain <broken"), (4, "", "")]
    found = {r["page_id"]: r for r in extract_pages(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[1]["text"] == "Head&line\nOne bold word\nTwo x" and found[1]["n_chars"] == 29
    assert found[2]["text"] == found[4]["text"] == "" and found[3]["text"].startswith("plain")


def test_what_a_whole_site_repeats_is_left_out(spark):
    rows = [(k, f"https://b.example/{k}", f"<div><p>Story number {k}</p></div><div><span>Site motto</span></div>") for k in range(20)]
    found = extract_pages(spark.createDataFrame(rows, PAGES)).collect()
    assert {r["text"] for r in found} == {f"Story number {k}" for k in range(20)}
    assert extract_pages(spark.createDataFrame([], PAGES)).count() == 0


def page_of(k: int, before: str = "", inside: str = "") -> str:
    return f"<body>{before}<div><p>Story {k} begins</p>{inside}<p>and story {k} ends</p></div></body>"


def test_menus_without_a_telling_name_are_left_out(spark):
    menu = "<div class='x1'><ul><li>Home</li><li>News</li><li>Shop</li></ul></div>"
    rows = [(k, f"https://c.example/{k}", page_of(k, menu)) for k in range(200)]
    found = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {k: f"Story {k} begins\nand story {k} ends" for k in range(200)}


def test_articles_keep_titled_parts_and_lose_notices(spark):
    parts = "<section id='related-work'><h2 id='search'>On search %d</h2><p>Others %d</p></section>"
    article = lambda k: f"<article><p>Body {k}</p><p>Read our terms.</p>{parts % (k, k)}</article>"
    rows = [(k, f"https://d.example/{k}", article(k)) for k in range(20)]
    copies = [(k, f"https://e.example/{k}", article(k if k < 3 else 3)) for k in range(20)]
    found = {(r["url"][8], r["page_id"]): r["text"] for r in extract_pages(spark.createDataFrame(rows + copies, PAGES)).collect()}
    assert found["d", 5] == "Body 5\nOn search 5\nOthers 5"
    assert found["e", 9] == "Body 3\nRead our terms.\nOn search 3\nOthers 3"


def test_archives_give_back_what_was_written(spark, tmp_path):
    rows = [(1, "http://a/é x", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", "a\r\n\r\nb" * 2000)]
    pages = spark.createDataFrame(rows, PAGES)
    found = {r["page_id"]: r for r in archive_round_trip(spark, pages).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id]["payload_bytes"], found[page_id]["payload_digest"]) == (len(payload), digest(payload))
    assert {k: r["refers_to"] for k, r in found.items()} == {1: 2, 2: None, 3: None, 4: None}
    archive_pages(pages, str(tmp_path / "w"), min_revisit_bytes=5)
    use_warc(spark)
    whole = spark.read.format("warc").load(str(tmp_path / "w")).where("record_type = 'response'")
    assert sorted(bytes(r["payload"]).decode() for r in whole.collect()) == sorted(html or "" for *_, html in rows)


def test_common_turns_become_the_prompt(spark):
    # Made-up chat turns.
    same = [(0, "system", "Be kind."), (1, "user", "Hi"), (1, "user", "Hi")]
    chosen, rejected = [*same, (2, "assistant", "Hello!"), (3, "user", "Bye")], [*same, (2, "assistant", None)]
    rows = [(1, "chosen", *t) for t in chosen] + [(1, "rejected", *t) for t in rejected]
    rows += [(2, side, 0, "assistant", "equal") for side in ("chosen", "rejected")] + [(3, "chosen", 0, None, "alone"), (None,) * 5]
    frame = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")
    found = {r["pair_id"]: r for r in format_preferences(frame).collect()}
    assert found[1]["prompt"] == "<|system|>\nBe kind.<|end|>\n<|user|>\nHi<|end|>\n" and found[1]["prompt_turns"] == 2
    assert [(s["text"], s["learn"]) for s in found[1]["chosen"]] == [
        ("<|assistant|>\n", False), ("Hello!<|end|>\n", True), ("<|user|>\n", False), ("Bye<|end|>\n", False),
    ]
    assert [s["text"] for s in found[1]["rejected"]] == ["<|assistant|>\n", "<|end|>\n"]
    assert found[1]["usable"] and not found[2]["usable"] and not found[3]["usable"] and set(found) == {1, 2, 3}
