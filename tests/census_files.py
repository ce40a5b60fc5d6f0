"""Two synthetic raw input files, small enough to compute every expected census result by hand."""

# "→" represents a tab and "·" a space. The last five lines are intentionally malformed.
_QUOTES = """\
土豆→2.00→x→鲁A→山东→济南
土豆→2.00→x→鲁A→山东→济南
生姜→8.00→x→鲁A→山东→济南
土豆→2.40→x→鲁B→山东→青岛
蛤蜊→9.00→x→鲁B→山东→青岛
樱桃→40.00→x→鲁B→山东→青岛
樱桃→42.00→y→鲁B→山东→青岛
生姜→8.50→x→鲁C→山东→威海
香菜→3.00→x→鲁D→山东→德州
香菜→1.00→x→晋A→山西→太原
香菜→9.00→y→晋A→山西→太原
香菜→2.00→x→晋B→山西→大同
香菜→2.00→x→晋B→山西→大同
香菜→5.00→y→晋B→山西→大同
土豆→1.00→x→晋A→山西→太原
土豆→1.25→x→晋B→山西→大同
生姜→7.00→x→晋A→山西→太原→
土豆→3.00→x→中心→北京→北京
生姜→9.00→x→中心→北京→北京
樱桃→50.00→x→中心→北京→北京
玉米·2.00··x·中心·北京·北京
樱桃→60.00→x→中心→辽宁→沈阳
樱桃→60.00→x→辽B→辽宁→大连
樱桃→55.00→y→辽B→辽宁→大连
粳米→5.00→x→吉A→吉林→长春
粳米→5.00→x→黑A→黑龙江→哈尔滨
玉米→2.00→x→黑A→黑龙江→哈尔滨

椰子→4.00→x→琼A→海南→
土豆→→x→鲁E→山东→济南
·土豆→2.00→x→鲁F→山东→济南
土豆→2.00→x→鲁·G→山东→济南
"""
_PROVINCES = "山东→ignored\n山西\n北京\n辽宁\n吉林\n黑龙江\n海南\n西藏\n西藏\n"


def write_census_files(folder):
    """Write both files with a byte order mark and CRLF line endings, and return their paths."""
    paths = folder / "quotes.txt", folder / "provinces.txt"
    for path, text in zip(paths, (_QUOTES, _PROVINCES), strict=True):
        path.write_text(
            text.replace("→", "\t").replace("·", " "),
            encoding="utf-8-sig",
            newline="\r\n",
        )
    return tuple(map(str, paths))
