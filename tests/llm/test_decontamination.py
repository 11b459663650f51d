from panelshock.llm.decontamination import find_leaks, template
from tests.llm.rows import ODD_TEXTS, documents

QUESTION = "A train leaves Berlin at 9 and runs 80 km per hour, so when does the train reach Hamburg if the way is 280 km long?"
FILLER = "some other words stand here before it. "


def leaks(spark, texts, items):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    return {(row.doc_id, row.item_id): row for row in find_leaks(documents(spark, texts), benchmark).collect()}


def test_copies_and_changed_questions_are_found(spark):
    changed = QUESTION.replace("Berlin", "Madrid").replace("80", "95").replace("Hamburg", "Toledo")
    texts = [FILLER + QUESTION + " and more", changed, QUESTION.upper().replace(",", ""), "a train leaves the town and " + FILLER * 5, *ODD_TEXTS]
    found = leaks(spark, texts, [QUESTION, "too short to tell", None, ""])
    assert set(found) == {(0, 0), (1, 0), (2, 0)}
    assert found[0, 0].changed_slots == 0 and found[1, 0].changed_slots == 4


def test_every_item_is_found_as_a_copy(spark):
    items = [
        "Name the capital of Peru.",
        "Solve 3 x + 4 y = 10 and 2 x - 5 y = 7",
        "Did Anna, Ben, Carla, Dora and Emil meet Fritz, Gina or Hugo in Rome, Paris or Oslo?",
        "Why?",
    ]
    copies = [FILLER + item + " " + FILLER for item in items]
    found = leaks(spark, copies + [copy.lower() for copy in copies] + [copy.title() for copy in copies], items)
    assert set(found) == {(4 * form + i, i) for form in range(3) for i in range(4)}
    assert {row.changed_slots for row in found.values()} == {0}
    assert all(row.covered_words == row.item_words for row in found.values())


def test_short_items_match_as_whole_sentences_or_lines_only(spark):
    texts = ["I wonder why the sky is blue today.", "He asked: why? Nobody knew", "first\nWHY\nlast", "why", "Tell me why.", "Why not?"]
    assert set(leaks(spark, texts, ["Why?"])) == {(1, 0), (2, 0), (3, 0)}


def test_inconsistent_values_are_no_copy(spark):
    item = "if Anna has 5 apples then Anna gives away 5 apples and how many does she keep now"
    same = item.replace("5", "7").replace("Anna", "Maria")
    other = item.replace("5 apples then Anna", "7 apples then Maria").replace("away 5", "away 8")
    assert set(leaks(spark, [same, other], [item])) == {(0, 0)}


def test_templates_ignore_case_and_marks():
    one, _, slots, _ = template(b"He paid 5 dollars to Tom.")
    two, _, _, _ = template(b'he PAID "17" Euros, to Ann')
    assert one.tolist() == two.tolist() and slots.tolist() == [False, False, True, True, False, True]


def test_empty_tables(spark):
    assert leaks(spark, [QUESTION], [None]) == {}
    assert find_leaks(documents(spark, ["a"]).where("false"), spark.createDataFrame([(1, QUESTION)], "item_id int, text string")).count() == 0
