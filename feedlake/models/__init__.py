"""Models trained on the data lake. Training and scoring both run on Spark."""
