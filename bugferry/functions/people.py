"""How people are written in destination text, in both migration profiles."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def db_display(realname: Column, login_name: Column) -> Column:
    """Table profile: realname + ' \\<<' + login + '>\\>' (the backslashes are literal).

    A null realname reads as ''; nothing is trimmed or case-folded.
    """
    return F.concat(F.coalesce(realname, F.lit("")), F.lit(" \\<<"), login_name, F.lit(">\\>"))


def login_map_column(login_map: Mapping[str, str]) -> Column | None:
    """The address -> login map as a map literal, or None when it is empty."""
    if not login_map:
        return None
    parts = []
    for address, login in sorted(login_map.items()):
        parts += [F.lit(address), F.lit(login)]
    return F.create_map(*parts)


def xml_person(address: Column, name: Column | None, login_map: Mapping[str, str]) -> Column:
    """XML profile: '@login' when the address is mapped; else 'name &lt;<address>&gt;' when the
    name is non-empty and holds no '@'; else the bare address. Null when the address is null.

    Pass ``name=None`` for CCs, which never use a name.
    """
    mapped = login_map_column(login_map)
    login = F.try_element_at(mapped, address) if mapped is not None else F.lit(None).cast("string")
    out = F.when(address.isNull(), F.lit(None).cast("string")).when(
        login.isNotNull(), F.concat(F.lit("@"), login)
    )
    if name is not None:
        named = name.isNotNull() & (name != "") & ~name.contains("@")
        out = out.when(named, F.concat(name, F.lit(" &lt;<"), address, F.lit(">&gt;")))
    return out.otherwise(address)


def xml_struct_person(person: Column, login_map: Mapping[str, str]) -> Column:
    """``xml_person`` over a STRUCT<_VALUE, _name>; null when the struct is null."""
    return F.when(person.isNotNull(), xml_person(person["_VALUE"], person["_name"], login_map))
