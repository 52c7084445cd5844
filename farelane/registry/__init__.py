"""Model registry: training runs, published versions and aliases."""

from farelane.registry.store import (
    Registry,
    RegistryError,
    ResolvedModel,
    alias_in_force,
    check_model_name,
    model_uri,
    resolve_uri_frame,
)

__all__ = [
    "Registry",
    "RegistryError",
    "ResolvedModel",
    "alias_in_force",
    "check_model_name",
    "model_uri",
    "resolve_uri_frame",
]
