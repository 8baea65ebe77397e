"""Jobs: each takes a Spark session and the folder of input tables, returns a DataFrame.

Jobs over the same folder in one session share their expensive intermediates (profiles,
parsed uploads); `forget()` drops those so the next job starts from the tables again.
"""
