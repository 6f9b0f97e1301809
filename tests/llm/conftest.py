from hypothesis import settings

settings.register_profile(
    "corpus", deadline=None, derandomize=True, database=None, max_examples=300
)
settings.load_profile("corpus")
