SELECT * FROM ${merged}
