"""Machine learning models trained on the shop's historical data.

Each module has a `run` job that trains on data from before a cutoff date, then writes the model,
its predictions and its evaluation metrics on the later data to a new directory.
"""
