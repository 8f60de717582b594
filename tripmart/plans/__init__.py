"""Jobs composed from the operators: reports, the monthly job and its variants.

Every job takes the Spark session and the folder holding the delivered
tables, and returns a DataFrame.
"""
