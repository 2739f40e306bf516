"""Training-data operators over text corpora: cleaning, de-duplication, scanning and tokenising at scale.

Every operator takes a DataFrame, names the columns it reads, ignores any other
column and returns a DataFrame. ``queries`` applies them to whole tables.
"""
