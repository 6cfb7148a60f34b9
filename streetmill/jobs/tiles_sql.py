"""DuckDB SQL equivalent of the element-to-tile assignment."""

from streetmill.plans.common_sql import LOCATED_NODES

SPLIT_INTO_TILES = f"""
WITH homes AS (
    SELECT floor(round(lat * 1e7) / 500000)::INTEGER AS tile_y,
           floor(round(lon * 1e7) / 500000)::INTEGER AS tile_x, id AS node_id
    FROM {LOCATED_NODES}
), tile_ways AS (
    SELECT DISTINCT tile_y, tile_x, id FROM homes JOIN ways_nodes USING (node_id) JOIN ways USING (id)
), guests AS (
    SELECT tile_y, tile_x, node_id FROM tile_ways JOIN ways_nodes USING (id)
    WHERE node_id IN (SELECT id FROM nodes)
    EXCEPT FROM homes
)
SELECT tile_y, tile_x, 'node' AS kind, node_id AS id, false AS borrowed FROM homes
UNION ALL SELECT tile_y, tile_x, 'way', id, false FROM tile_ways
UNION ALL SELECT tile_y, tile_x, 'node', node_id, true FROM guests"""
