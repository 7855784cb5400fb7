"""A Bronze/Silver/Gold warehouse with data quality checks and e-commerce sales analytics."""

from tillhouse.session import build_session
from tillhouse.shop import Shop

__all__ = ["Shop", "build_session"]
