"""Business settings that the reports depend on.

The defaults describe the Y3 laminating-film family as the plant records it.
Pass another ``Family`` or ``LayerRules`` to trace a different material family
or classify other layer classes.
"""

from __future__ import annotations

from dataclasses import dataclass

# Labels written into report columns; other tools read these exact values.
DIRECT_LABEL = "DIRECTO"
INHERITED_LABEL = "MODMED_LOTE_Y3"
PREPACKED_LABEL = "PREEMPAQUE"
PENDING_LABEL = "PENDIENTE"
BLANK_ORDER = "000000000000"
CANCELLED_MARK = "X"


@dataclass(frozen=True)
class Family:
    """How a material family is recognised in the movements.

    family_text: lower-case text whose presence in a description marks a family row.
    inherited_text: lower-case text of the other material name under which family
        lots are consumed (used by the consumption rule).
    origin_warehouses: receiving warehouses whose family rows name the seed lots.
    production_warehouses: warehouses whose issues count as production consumption.
    consumption_classes: movement classes that are issues (to an order or cost centre).
    prepack_model: notification model that marks pre-packing.
    include_cancelled: count cancelled notifications (ANULADO 'X') like the others.
    exclude_blank_order: drop the all-zero order, which gathers every order-less issue.
    exclude_blank_lots: drop blank and null lots from the seed sets.
    """

    family_text: str = "y3"
    inherited_text: str = "modmed"
    origin_warehouses: tuple[str, ...] = ("IM02",)
    production_warehouses: tuple[str, ...] = ("IM01", "PP04")
    consumption_classes: tuple[str, ...] = ("261", "201")
    prepack_model: str = "PREEMPQ"
    include_cancelled: bool = True
    exclude_blank_order: bool = False
    exclude_blank_lots: bool = False


@dataclass(frozen=True)
class LayerRules:
    """How bill-of-materials layers are read.

    glass_type / polycarbonate_type: TIPO values of the boundary layers.
    family_prefix / inherited_prefix: case-sensitive CLASE prefixes of the
        family interlayer and of the MODMED interlayer.
    stock_item_category: TIPO_POSICION of BOM rows that are real layers.
    """

    glass_type: str = "SL"
    polycarbonate_type: str = "PC"
    family_prefix: str = "Z_Y3_"
    inherited_prefix: str = "Z_PUMED_"
    stock_item_category: str = "K"
    # Layer class labels and composition part names, in composition order.
    family_label: str = "Y3"
    inherited_label: str = "MODMED"
    other_label: str = "OTRO"
    other_part: str = "OTROS"


DEFAULT_FAMILY = Family()
DEFAULT_LAYERS = LayerRules()
