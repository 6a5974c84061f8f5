SELECT * REPLACE (floors::DOUBLE AS floors) FROM ${silver}
