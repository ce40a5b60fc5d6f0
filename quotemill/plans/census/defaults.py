"""Default provinces and products for the census analyses."""

SHANDONG = "山东"
SHANXI = "山西"
NORTH_EAST = ("黑龙江", "吉林", "辽宁")

POTATO = "土豆"
CHERRY = "樱桃"
CLAM = "蛤蜊"
