"""Toxicity scoring for text that may be obfuscated by leetspeak, spacing or repetition."""

from tablecast.llm.toxicity.characters import CharacterModel
from tablecast.llm.toxicity.deobfuscation import deobfuscate
from tablecast.llm.toxicity.model import ToxicityModel

__all__ = ["CharacterModel", "ToxicityModel", "deobfuscate"]
