"""Per-site settings. Each site has its own inbox and its own published tables."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from pathlib import Path
from typing import Any


class SettingsError(ValueError):
    """A setting is unknown, has the wrong type, or is required by a delivery but missing."""


@dataclass(frozen=True)
class SiteSettings:
    """Settings for ingesting and publishing one site's deliveries.

    Attributes:
        line_value_threshold: Header CSV rows are kept only if price times stock exceeds this.
        own_seller_id: Our own seller ID in marketplace DBF files.
        own_seller_name: Our own seller name in marketplace workbooks.
        collect_stocks: Whether to publish competitors' stock levels.
        use_new_links: Whether links learned in a run apply to that run, or only to later runs.
        database_url: The JDBC URL of the database holding the site's catalog and state tables.
            If unset, they are stored as Parquet.
    """

    line_value_threshold: float | int = 200
    own_seller_id: int | None = 900
    own_seller_name: str = "Наш склад"
    collect_stocks: bool = False
    use_new_links: bool = True
    database_url: str | None = field(default=None, repr=False)

    def updated(self, overrides: Mapping[str, Any]) -> "SiteSettings":
        """Return a copy with `overrides` applied, rejecting unknown names and invalid types."""
        field_types = {setting.name: setting.type for setting in fields(self)}
        for name, value in overrides.items():
            if name not in field_types:
                raise SettingsError(
                    f"unknown setting {name!r}; known are {sorted(field_types)}"
                )
            if not isinstance(value, field_types[name]):
                raise SettingsError(f"setting {name!r} cannot be {value!r}")
        return replace(self, **overrides)


@dataclass(frozen=True)
class Sites:
    """Default settings and per-site overrides.

    Settings are validated per site, so an invalid override fails only that site.
    """

    defaults: Mapping[str, Any] = field(default_factory=dict)
    overrides: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | Path) -> "Sites":
        """Read a TOML file with a `[defaults]` table and one `[sites.NAME]` table per site."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown := config.keys() - {"defaults", "sites"}:
            raise SettingsError(f"unknown sections in {path}: {sorted(unknown)}")
        return cls(config.get("defaults", {}), config.get("sites", {}))

    def settings(self, site: str | None = None) -> SiteSettings:
        """Return the default settings with the site's overrides, if any, applied."""
        return SiteSettings().updated({**self.defaults, **self.overrides.get(site, {})})


DEFAULT_SITES = Sites(
    overrides={
        "north": {"collect_stocks": True},
        "south": {"line_value_threshold": 500},
    }
)
