import os


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment only.
    return os.environ["TEST_DATA_DIR"]
