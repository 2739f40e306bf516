from menucast.llm.quotation import levels, link_quotations
from rows import by_id


def messages(spark, rows):
    return spark.createDataFrame([(i, t, 1) for i, t in rows], "message_id long, text string, parent_id int")


def test_levels():
    """A made-up mail with two levels of quotes."""
    text = "Yes.\n\nAnn wrote:\n> Shall we?\n> Bob wrote:\n>> It rains.\n> > Much.\n>\n> Or later?\n\nBye"
    assert levels(text) == ["Yes.\n\n\nBye", "Shall we?\n\nOr later?", "It rains.\nMuch."]


def test_conversations_in_reply_order(spark):
    """Made-up mails: a thread with a side branch, a partial quote, an unknown quote and plain rows."""
    found = by_id(link_quotations(messages(spark, [
        (1, "It rains.\n\nBring a coat."), (2, "Shall we go?\n\n> It  RAINS.\n>\n> Bring a coat."), (3, "Later.\n> It rains."),
        (4, "Yes.\nAnn wrote:\n> Shall we go?\n>> It rains.\n>>\n>> Bring a coat."), (5, "Who?\n> nobody said this"),
        (6, None), (7, ""), (8, "Fine.\n> Yes."), (None, "x"), (8, "Fine.\n> Yes.")])), "message_id")
    assert {i: (r.conversation_id, r.depth, r.parent_id) for i, r in found.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 1, 1), 4: (1, 2, 2), 5: (5, 0, None), 6: (6, 0, None), 7: (7, 0, None), 8: (1, 3, 4)}
    assert found[4].text == "Yes."


def test_long_threads_and_common_first_messages(spark):
    rows = [(i, f"turn {i}" + (f"\n> turn {i - 1}" if i else "")) for i in range(70)]
    rows += [(1000 + i, f"answer {i}\n> turn 0") for i in range(2000)]
    found = by_id(link_quotations(messages(spark, rows)), "message_id")
    assert all(found[i].depth == i and found[i].conversation_id == 0 for i in range(70))
    assert all(found[1000 + i].parent_id == 0 for i in range(2000))
    assert link_quotations(messages(spark, [])).count() == 0


def test_inline_answers_and_missing_parents(spark):
    """Made-up mails: answers between quoted paragraphs, and a reply to a mail that is missing."""
    found = by_id(link_quotations(messages(spark, [
        (1, "First point,\nin two lines.\n\nSecond point.\n\nThird point."),
        (2, "> First point,\n> in two lines.\nAgreed.\n> Third point.\nNever."),
        (3, "Fine.\n\nBob wrote:\n> This mail is missing.\n>\n> Ann wrote:\n>> First point,\n>> in two lines.\n>>\n>> Second point.\n>>\n>> Third point."),
        (4, "Good.\n> Fine.\n>> This mail is missing.")])), "message_id")
    assert {i: (r.conversation_id, r.depth, r.parent_id) for i, r in found.items()} == {1: (1, 0, None), 2: (1, 1, 1), 3: (1, 1, 1), 4: (1, 2, 3)}
