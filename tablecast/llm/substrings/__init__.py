"""Seed-and-extend substring deduplication that removes repeated passages from later documents."""

from tablecast.llm.substrings.dedup import remove_repeats
from tablecast.llm.substrings.matching import RepeatMatcher

__all__ = ["RepeatMatcher", "remove_repeats"]
