"""Supported price list layouts."""

from pricetide.layouts.dbf import SklitClient, Unico
from pricetide.layouts.matrices import (
    Farmnet,
    Fefivemin,
    Iafivemin,
    Iametr,
    Pharmmarket,
    Top1000,
)
from pricetide.layouts.rows import (
    April,
    AprilKrd,
    CodeMapping,
    Iaprotek,
    Katrenvrn,
    Manuscript,
    Medlineklg,
    Yugfarm,
)
from pricetide.layouts.text import AprilKrdCsv, Eprica, Iacsv, Mapteka

POSITIONAL_LAYOUTS = (Eprica, Mapteka, AprilKrdCsv)
DBF_LAYOUTS = (SklitClient, Unico)
ROW_LAYOUTS = (Iaprotek, Katrenvrn, AprilKrd, April, Yugfarm, Manuscript, Medlineklg)
MATRIX_LAYOUTS = (Iafivemin, Iametr, Pharmmarket, Top1000, Farmnet, Fefivemin)

RECORD_LAYOUTS = (Iacsv, *POSITIONAL_LAYOUTS, *DBF_LAYOUTS)
WORKBOOK_LAYOUTS = (*ROW_LAYOUTS, *MATRIX_LAYOUTS)
FEED_LAYOUTS = (*RECORD_LAYOUTS, *WORKBOOK_LAYOUTS)
ALL_LAYOUTS = (CodeMapping, *FEED_LAYOUTS)
