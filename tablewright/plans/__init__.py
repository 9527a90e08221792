"""Ready-made batch jobs over the university and shop tables.

A job takes a session and a data folder and returns a DataFrame. One that writes also takes ``output_dir``,
a ``TableStore`` folder. Where SQL can state a job's result, that SQL lies beside it under the job's name.
"""
