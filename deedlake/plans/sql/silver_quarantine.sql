SELECT raw.*, rule FROM ${judged} WHERE rule IS NOT NULL
