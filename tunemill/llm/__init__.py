"""Text preprocessing for LLM training: filtering, deduplication, archives and sequence packing.

Each operator has its own module and works on any DataFrame; ``queries`` applies them to the
datasets in a data folder. The rest of the library does not depend on this package.
"""
