"""Main content extraction from web pages, using gradient-boosted trees over DOM nodes."""

from tablecast.llm.extraction.model import ExtractionModel

__all__ = ["ExtractionModel"]
