"""Behavioral risk scoring of login events on Spark."""

from loginrisk.operators.rules import Rule, standard_rules
from loginrisk.operators.scoring import publish_scores, score_logins
from loginrisk.plans.views import publish_view, query_warehouse
from loginrisk.session import build_session
from loginrisk.settings import Points, ScoringSettings
from loginrisk.sources.store import Store
from loginrisk.sources.stored_warehouse import open_warehouse
from loginrisk.sources.tables import Warehouse

__all__ = [
    "Points",
    "Rule",
    "ScoringSettings",
    "Store",
    "Warehouse",
    "build_session",
    "open_warehouse",
    "publish_scores",
    "publish_view",
    "query_warehouse",
    "score_logins",
    "standard_rules",
]
