"""What Spark did to compute a table."""


def shuffles(df):
    """How many shuffles were made, and how many were read again."""
    df.collect()
    lines = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    again = sum("ReusedExchange" in line for line in lines)
    return sum("Exchange hashpartitioning" in line for line in lines) - again, again
