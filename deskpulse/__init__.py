"""Batch and streaming analytics for support-desk calls and chats, on PySpark."""

from deskpulse.dataset import Dataset
from deskpulse.session import build_session

__all__ = ["Dataset", "build_session"]
