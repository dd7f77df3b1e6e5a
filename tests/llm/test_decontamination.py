from demandcast.llm.decontamination import find_leaks

ITEM = "At the market Tom sells 12 red apples for 3 dollars, and then Tom gives 12 more of them to his old friend Ann for 5 km of rope."


def test_finds_questions_with_other_values(spark):
    filler = "Rain fell on the quiet town while people went on with their day. "
    other = ITEM.replace("Tom", "Bob").replace("12", "40").replace("3 dollars", "9 euros").replace("Ann", "Eve")
    mixed = ITEM.replace("Tom", "Bob", 1).replace("12", "40", 1)
    texts = {1: filler + ITEM + " " + filler, 2: filler * 3 + other, 3: filler * 4, 4: filler + mixed, 5: ITEM.upper(), 6: None, 7: "", 8: ITEM[:30], 9: other}
    texts |= {10: " ".join(mixed.split()[2:16]), 11: ITEM.lower()}  # 10 has no run of 12 words with steady values
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(1, filler, 0), (1, texts[1], 0), (None, ITEM, 0)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, ITEM, 0), (8, "too short", 0), (9, None, 0), (None, ITEM, 0)], "item_id long, text string, doc_id int")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, items).collect()}
    assert set(found) == {(i, 7) for i in (1, 2, 4, 5, 9, 11)}
    assert found[4, 7].words == 23 and found[5, 7].words == found[11, 7].words == len(ITEM.split())
    assert found[1, 7].changed == 0 and found[2, 7].changed >= 3
    assert found[1, 7].words >= 25


def test_lists_of_other_numbers_or_names_are_no_leaks(spark):
    numbers = "Sort these: 17 4 98 23 51 6 77 12 39 80 45 61 33"
    names = "Seated were Ann Bob Carl Dora Emil Fred Gina Hans Ida Jon Kim and Lea"
    texts = {
        1: "The figures of the year are 5 9 12 44 71 3 15 62 90 31 27 8 50 66 and no more.",
        2: "In the room were Max Nora Olga Paul Quin Rosa Sven Tina Udo Vera Will and Xena",
        3: f"A puzzle. {numbers} Done.",
        4: f"Last night {names} at one table",
        5: "1 2 3 4 5 6 7 8 " * 3_000,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, numbers), (2, names)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.changed) for r in find_leaks(docs, items).collect()) == [(3, 1, 0), (4, 2, 0)]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
