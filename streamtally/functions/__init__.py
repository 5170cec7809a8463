"""Column expressions shared by the operators."""

from streamtally.functions import codec, draws, text

__all__ = ["codec", "draws", "text"]
