import random
import time

from pyspark.sql import functions as F

from fleetpulse.llm.quotations import link_quotations, nearest_earlier


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def edited(draw, line, times):
    for _ in range(times):
        place = draw.randrange(len(line))
        line = line[:place] + draw.choice(["", "ñ", "x" + line[place]]) + line[place + 1 :]
    return line


def test_conversations_from_quotations(spark):
    # Messages made up for the test.
    texts = {
        1: "Shall we meet on Monday?",
        2: "Yes, at noon.\n> Shall we meet on  Monday?",
        3: "No, Tuesday is better.\n\n> shall we meet on Monday?",
        4: "Fine with me.\n> Yes, at noon.\n> > Shall we meet on Monday?",
        5: "Great!\n> Fine with me.\n>> Yes, at noon.\n>>> Shall we meet on Monday?",
        6: "Where was this said?\n> Nobody said this.",
        7: None,
        8: "",
        9: "> Shall we meet on Monday?",
        10: "Yes, at noon.\n> Is the shop open?",
        11: "Thanks.\n> Yes, at noon.\n> > Is the shop open?",
    }
    rows = [(i, t, 0) for i, t in texts.items()]
    frame = spark.createDataFrame([*rows, rows[1], (None, "hello", 0)], "message_id bigint, text string, depth int")
    found = {r.message_id: r for r in link_quotations(frame).collect()}
    assert {i: (r.conversation_id, r.depth, r.parent_id) for i, r in found.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 1, 1), 4: (1, 2, 2), 5: (1, 3, 4), 6: (6, 0, None), 7: (7, 0, None), 8: (8, 0, None),
        9: (1, 1, 1), 10: (10, 0, None), 11: (10, 1, 10), None: (None, 0, None),
    }
    assert found[5].text == "Great!" and found[9].text == ""
    assert link_quotations(frame).count() == len(texts) + 2
    assert link_quotations(frame.limit(0)).count() == 0


def test_parts_of_messages_are_found(spark):
    # Messages made up for the test.
    texts = {
        1: "The hall is booked.\nBring your own chairs.\n\nWho can cook for twenty people?",
        2: "The bus leaves at nine.\nIt will not wait.",
        3: "I can cook.\n> Who can cook for\n> twenty people?",
        4: "> The hall is booked.\nWhich hall?\n> Bring your own chairs.\nI have none.",
        5: "Both are fine.\n> The bus leaves at nine.\n\n> I can cook.",
        6: "The old one.\n> Which hall?\n> > The hall is booked.",
    }
    frame = spark.createDataFrame(list(texts.items()), "message_id bigint, text string")
    assert {r.message_id: r.parent_id for r in link_quotations(frame).collect()} == {1: None, 2: None, 3: 1, 4: 1, 5: 2, 6: 4}


def test_the_nearest_of_equal_messages_is_answered(spark):
    # Messages made up for the test: many conversations open with the same words.
    rows = [(2 * i + k, "Yes.\n> Hello, is anyone there?" if k else "Hello, is anyone there?") for i in range(300) for k in (0, 1)]
    frame = spark.createDataFrame(rows, "message_id bigint, text string").repartition(5)
    assert all(r.parent_id == (r.message_id - 1 if r.message_id % 2 else None) for r in link_quotations(frame).collect())
    places = frame.selectExpr("1L as key", "message_id", "cast(message_id div 50 as int) as span", "message_id % 7 = 6 as asks")
    found = nearest_earlier(places).collect()
    assert len(found) == 85 and all(r.found == r.message_id - 1 for r in found)
