"""Detect credentials in text using only SQL functions: a broad regex finds candidates and a random forest classifies them."""

from tablewright.llm.secrets.examples import starter_findings
from tablewright.llm.secrets.model import SecretModel
from tablewright.llm.secrets.operator import redact_secrets, scan_secrets

__all__ = ["SecretModel", "redact_secrets", "scan_secrets", "starter_findings"]
