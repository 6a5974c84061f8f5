SELECT written.* REPLACE (typed.waterfront AS waterfront) FROM ${typed} AS typed
